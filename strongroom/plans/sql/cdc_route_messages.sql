WITH {{messages}}
SELECT topic, partition_id, log_offset, source_table, op,
    CASE op WHEN 'u' THEN 'update' WHEN 'd' THEN 'ignore' ELSE 'insert' END AS action,
    coalesce(
        nullif(regexp_extract(body->>'$.source.db', '^((user|order|logistics)_service)_db$', 1),
            ''),
        system, 'user_service') AS source_system_id,
    change_time, lsn, system IS NOT NULL AS is_captured
FROM messages WHERE kind NOT IN ('tombstone', 'malformed', 'no_table')
