WITH {{messages}}
SELECT coalesce(source_table, 'unrouted') AS source_table, broker_ts::DATE AS arrival_date,
    count(*) AS messages, count(*) FILTER (kind = 'tombstone') AS tombstones,
    count(*) FILTER (kind = 'malformed') AS malformed,
    sum(coalesce(len(message_value), 0))::BIGINT AS value_chars
FROM messages GROUP BY ALL
