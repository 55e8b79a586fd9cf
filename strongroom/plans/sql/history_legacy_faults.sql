WITH {{changes}},
{{legacy_intervals}},
counted AS (
    SELECT *, count(*) FILTER (load_end_date IS NULL) OVER (PARTITION BY source_table, business_key)
        AS open_rows
    FROM legacy_intervals
)
SELECT source_table, count(DISTINCT business_key) AS key_count,
    count(DISTINCT business_key) FILTER (open_rows = 0) AS without_open_row,
    count(DISTINCT business_key) FILTER (open_rows > 1) AS with_several_open_rows,
    count(DISTINCT business_key) FILTER (load_end_date < load_date) AS with_end_before_start
FROM counted GROUP BY source_table
