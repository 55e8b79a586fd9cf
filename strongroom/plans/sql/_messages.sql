{{source_columns}},
-- Every subscribed message once, with its kind, table, op, key, time and place in both orders.
bodies AS (
    SELECT *, row_number() OVER (ORDER BY broker_ts, topic, partition_id, log_offset) AS arrival,
        IF(json_type(try_cast(message_value AS JSON)) = 'OBJECT', message_value, NULL)::JSON AS body
    FROM (
        SELECT *, count(*) AS deliveries FROM change_events
        WHERE starts_with(topic, 'postgres-master') GROUP BY ALL)
),
envelopes AS (
    SELECT *,
        coalesce(nullif(body->>'$.source.table', ''), nullif(split_part(topic, '.', 3), ''))
            AS source_table,
        coalesce(nullif(body->>'__op', ''), nullif(body->>'op', ''), CASE
            WHEN json_exists(body, 'before') AND json_exists(body, 'after') THEN 'u'
            WHEN json_exists(body, 'before') THEN 'd' ELSE 'c' END) AS op,
        epoch_ms(nullif(try_cast(regexp_extract(body->>'__source_ts_ms', '^\d{1,14}$') AS BIGINT),
            0))
            AS flat_time,
        epoch_ms(nullif(try_cast(regexp_extract(body->>'$.source.ts_ms', '^\d{1,14}$') AS BIGINT),
            0))
            AS nested_time,
        coalesce(
            try_cast(regexp_extract(body->>'__source_lsn', '^-?\d+$') AS BIGINT),
            try_cast(regexp_extract(body->>'$.source.lsn', '^-?\d+$') AS BIGINT)) AS lsn
    FROM bodies
),
images AS (
    SELECT *, coalesce(flat_time, nested_time, broker_ts) AS change_time,
        IF(op = 'd', 'before', 'after') AS holder,
        CASE WHEN NOT json_exists(body, holder) THEN body
            WHEN json_type(body, holder) = 'OBJECT' THEN json_extract(body, holder) END AS image
    FROM envelopes LEFT JOIN source_tables USING (source_table)
),
keyed AS (
    SELECT *, list_transform(key_columns, lambda c: coalesce(
        IF(json_type(image, c) IN ('OBJECT', 'ARRAY'), NULL, nullif(image->>c, '')),
        IF(op = 'u', nullif(body->>('$.before.' || c), ''), NULL))) AS key
    FROM images
),
messages AS MATERIALIZED (
    SELECT *, key[1] AS business_key, md5(key[1] || '|' || system) AS hub_key,
        row_number() OVER (ORDER BY change_time, lsn NULLS LAST, topic, partition_id, log_offset)
            AS log_place,
        CASE WHEN coalesce(message_value, '') = '' OR json_keys(body) = [] THEN 'tombstone'
            WHEN body IS NULL THEN 'malformed'
            WHEN source_table IS NULL THEN 'no_table'
            WHEN system IS NULL THEN 'unknown_table'
            WHEN image IS NULL THEN 'no_image'
            WHEN list_count(key) < len(key) THEN 'no_key'
            WHEN op = 'd' THEN 'delete' ELSE 'change' END AS kind
    FROM keyed
)
