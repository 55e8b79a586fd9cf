WITH {{messages}}
SELECT topic, partition_id, log_offset, source_table, business_key, change_time, broker_ts,
    max(change_time) OVER (PARTITION BY source_table, business_key ORDER BY arrival) AS newest_seen,
    (epoch_us(newest_seen) - epoch_us(change_time)) // 1000 AS behind_ms
FROM messages WHERE kind = 'change' AND hub_name IS NOT NULL
QUALIFY newest_seen > change_time
