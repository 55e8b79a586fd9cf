{{source_columns}},
-- Needs csv_defaults(column_name, fallback). f maps a record's columns to their texts.
csv_split AS (
    SELECT *, split_part(file_name, '/', 1) AS source_table,
        regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS raw,
        array_to_string(raw, ',') = record_text AS is_well_quoted
    FROM csv_records WHERE record_no != 0
),
csv_fields AS (
    SELECT *, coalesce(
            IF(raw[place][1] = '"', replace(raw[place][2:-2], '""', '"'), nullif(raw[place], '')),
            fallback) AS text,
        CASE type
            WHEN '' THEN true
            WHEN 'flag' THEN lower(text) IN ('true', 'false', 't', 'f')
            WHEN 'int' THEN text SIMILAR TO '-?\d+' AND try_cast(text AS INT) IS NOT NULL
            WHEN 'date' THEN text SIMILAR TO '\d{4}-\d\d-\d\d' AND year(try_cast(text AS DATE)) > 0
            WHEN 'ts' THEN text SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?'
                AND year(try_cast(text AS TIMESTAMP)) > 0
            ELSE text SIMILAR TO '-?\d+(\.\d+)?' AND len(split_part(text, '.', 2)) <= scale
                AND len(ltrim(split_part(text, '.', 1), '-0')) <= whole_digits END AS fits
    FROM csv_split
    LEFT JOIN source_columns USING (source_table)
    LEFT JOIN csv_defaults USING (column_name)
),
csv_rows AS (
    SELECT file_name, record_no, record_text, source_table, count(place) AS width,
        bool_and(is_well_quoted) AND min(len(raw)) = count(place) AS has_shape,
        arg_min(column_name, place) FILTER (text IS NOT NULL AND fits IS NOT TRUE) AS mistyped,
        arg_min(column_name, place) FILTER (text IS NULL AND is_required) AS missing,
        map_from_entries(list((column_name, text)) FILTER (place IS NOT NULL)) AS f
    FROM csv_fields GROUP BY ALL
),
csv_judged AS MATERIALIZED (
    SELECT *, CASE
        WHEN width = 0 THEN 'unknown_table'
        WHEN NOT has_shape THEN 'shape'
        WHEN mistyped IS NOT NULL THEN 'type'
        WHEN missing IS NOT NULL THEN 'required'
        WHEN len(f['currency']) > 3
            OR try(least(f['unit_price']::DOUBLE, f['total_price']::DOUBLE)) < 0
            OR try(least(f['quantity']::INT, f['volume_cubic_cm']::INT, f['package_count']::INT,
                f['max_capacity_cubic_meters']::DOUBLE, f['max_capacity_packages']::INT)) <= 0
            OR (source_table = 'shipments' AND try(f['weight_grams']::INT) <= 0)
            OR (f['destination_type'] = 'pickup_point'
                AND (f['destination_pickup_point_code'] IS NULL
                OR f['destination_address_external_id'] IS NOT NULL))
            OR (f['destination_type'] = 'address' AND (f['destination_address_external_id'] IS NULL
                OR f['destination_pickup_point_code'] IS NOT NULL))
        THEN 'check' END AS own_reason
    FROM csv_rows
),
csv_repeats AS (
    SELECT file_name, record_no, arg_min(column_name, place) AS repeated
    FROM (
        FROM csv_judged JOIN source_columns USING (source_table)
            JOIN source_tables USING (source_table)
        WHERE own_reason IS NULL AND hub_name IS NOT NULL
            AND (is_key OR column_name IN ('order_number', 'tracking_number'))
        QUALIFY row_number() OVER (
            PARTITION BY source_table, column_name, f[column_name] ORDER BY file_name,
                record_no) > 1)
    GROUP BY ALL
),
csv_verdicts AS (
    SELECT *, IF(repeated IS NULL, own_reason, 'duplicate') AS reason,
        CASE own_reason WHEN 'type' THEN mistyped WHEN 'required' THEN missing ELSE repeated END
            AS column_name
    FROM csv_judged LEFT JOIN csv_repeats USING (file_name, record_no)
)
