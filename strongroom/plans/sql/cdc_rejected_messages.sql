WITH {{messages}}
SELECT topic, partition_id, log_offset, kind AS reason,
    IF(kind = 'malformed', NULL, source_table) AS source_table, broker_ts, message_value
FROM messages WHERE kind NOT IN ('tombstone', 'change', 'delete')
