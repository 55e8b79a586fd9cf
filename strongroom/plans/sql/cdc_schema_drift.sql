WITH {{changes}},
findings AS (
    SELECT source_table, column_name AS field_name, 'extra' AS drift, change_time
    FROM fields JOIN source_tables USING (source_table)
    WHERE kind = 'change' AND place IS NULL AND column_name != serial_id
        AND NOT starts_with(column_name, '__')
    UNION ALL
    SELECT source_table, column_name, 'absent', change_time
    FROM messages JOIN source_columns USING (source_table)
    WHERE kind = 'change' AND NOT json_exists(image, column_name)
)
SELECT source_table, field_name, drift, count(*) AS message_count,
    min(change_time) AS first_seen, max(change_time) AS last_seen
FROM findings GROUP BY ALL
