WITH {{changes}}
SELECT run, t.source_table, count(DISTINCT business_key) AS hub_rows,
    count(DISTINCT (business_key, change_time)) FILTER (NOT is_bare) AS versions,
    count(DISTINCT business_key) FILTER (NOT is_bare) AS open_versions,
    max(change_time) FILTER (NOT is_bare) AS last_load_date
FROM (SELECT source_table, unnest([1, 2, 3]) AS run FROM source_tables WHERE hub_name IS NOT NULL) t
LEFT JOIN changes c ON c.source_table = t.source_table AND (run > 1 OR broker_ts < '2025-01-01')
GROUP BY ALL
