SELECT topic, partition_id, count(*) AS deliveries, count(DISTINCT log_offset) AS messages,
    deliveries - messages AS redeliveries,
    count(DISTINCT log_offset) FILTER (message_value IS NOT NULL) - count(DISTINCT message_value)
        AS resent,
    count(DISTINCT log_offset) FILTER (message_value IS NULL) AS null_values,
    min(log_offset) AS first_offset, max(log_offset) + 1 AS next_offset
FROM change_events GROUP BY topic, partition_id
