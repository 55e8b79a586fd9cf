{{messages}},
-- Every member of every image, read in each of the ways that a column may be read.
members AS (
    SELECT arrival, source_table, kind, change_time, member.key AS column_name,
        coalesce(key[list_position(key_columns, member.key)], member.value->>'$') AS sent,
        IF(json_type(member.value) IN ('OBJECT', 'ARRAY') AND member.key NOT IN key_columns,
            NULL, sent) AS text,
        try_cast(regexp_extract(text, '^-?\d+$') AS BIGINT) AS whole,
        hex(from_base64(nullif(regexp_extract(
            text, '^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$'), ''))) AS bytes
    FROM (
        SELECT *, unnest(map_entries(image::MAP(VARCHAR, JSON))) AS member
        FROM messages WHERE kind IN ('change', 'delete'))
),
fields AS MATERIALIZED (
    SELECT *, try_cast(whole AS INT) AS "int",
        CASE text WHEN 'true' THEN true WHEN 'false' THEN false END AS flag,
        CASE WHEN whole BETWEEN 1000000000 AND 253402300799 THEN make_timestamp(whole * 1000000)
            WHEN whole BETWEEN 1000000000000 AND 253402300799999 THEN make_timestamp(whole * 1000)
            WHEN whole BETWEEN 1000000000000000 AND 253402300799999999 THEN make_timestamp(whole)
            WHEN regexp_matches(text, '^0000|[ T]24') THEN NULL
            WHEN regexp_full_match(text,
                '\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,6})?|T\d\d:\d\d:\d\d\.\d{1,6}Z)?')
            THEN try_cast(rtrim(text, 'Z') AS TIMESTAMP) END AS ts,
        IF(whole BETWEEN -99999 AND 99999, DATE '1970-01-01' + whole::INT, ts::DATE) AS "date",
        try(('0x' || bytes)::UBIGINT::HUGEINT - IF(bytes >= '8', 1::HUGEINT << 4 * len(bytes), 0))
            AS unscaled,
        IF(abs(unscaled) < 10 ** (whole_digits + scale),
            unscaled::DECIMAL(20, 0) * IF(scale = 2, 0.01, 0.00000001), NULL) AS amount
    FROM members LEFT JOIN source_columns USING (source_table, column_name)
),
-- f maps each column of a change or delete to its readings.
changes_and_deletes AS MATERIALIZED (
    SELECT * FROM messages JOIN (
        SELECT arrival, count(sent) FILTER (NOT is_key) = 0 AS is_bare,
            map_from_entries(list((column_name, struct_pack(
                sent, text, "int", flag, ts, "date", amount,
                money := try_cast(amount AS DECIMAL(15, 2)))))) AS f
        FROM fields GROUP BY arrival) USING (arrival)
    UNION ALL BY NAME
    SELECT *, true AS is_bare FROM messages WHERE kind = 'change' AND json_keys(image) = []
),
changes AS (SELECT * FROM changes_and_deletes WHERE kind = 'change'),
versions AS (
    SELECT *, change_time AS load_date,
        lead(change_time) OVER (PARTITION BY source_table, key ORDER BY change_time)
            AS load_end_date
    FROM (
        SELECT * FROM changes WHERE NOT is_bare
        QUALIFY log_place = min(log_place) OVER (PARTITION BY source_table, key, change_time))
),
current_versions AS (SELECT * FROM versions WHERE load_end_date IS NULL)
