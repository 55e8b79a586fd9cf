WITH {{changes}},
times AS (
    SELECT *, IF(type = 'date', "date"::TIMESTAMP, ts) AS value
    FROM fields WHERE kind = 'change' AND type IN ('ts', 'date') AND sent IS NOT NULL
)
SELECT source_table, column_name,
    CASE WHEN value IS NULL THEN 'unreadable' WHEN whole IS NULL THEN 'text'
        WHEN whole < 1000000000 THEN 'days' WHEN whole < 1000000000000 THEN 'seconds'
        WHEN whole < 1000000000000000 THEN 'millis' ELSE 'micros' END AS form,
    count(*) AS value_count, min(value) AS earliest, max(value) AS latest
FROM times GROUP BY ALL
