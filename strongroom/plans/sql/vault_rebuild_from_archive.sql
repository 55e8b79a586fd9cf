WITH {{changes}}
SELECT source_table,
    (SELECT count(DISTINCT business_key) FROM changes WHERE source_table = t.source_table)
        AS hub_rows,
    count(load_date) AS versions, count(load_date) FILTER (load_end_date IS NULL) AS open_versions,
    max(load_date) AS last_load_date
FROM source_tables t LEFT JOIN versions USING (source_table)
WHERE t.hub_name IS NOT NULL GROUP BY source_table
