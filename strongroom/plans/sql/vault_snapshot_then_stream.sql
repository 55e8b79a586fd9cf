WITH {{changes}},
{{exported_entities}},
loaded AS (
    SELECT *, TIMESTAMP '2025-01-15' AS load_date, 'snapshot' AS origin
    FROM exported_entities WHERE business_key != ''
    UNION ALL
    SELECT source_table, business_key, f['updated_at'].ts, load_date, 'stream'
    FROM versions WHERE hub_name IS NOT NULL AND load_date > '2025-01-15'
)
SELECT source_table, md5(business_key || '|' || system) AS hub_key, load_date,
    lead(load_date) OVER (PARTITION BY source_table, business_key ORDER BY load_date)
        AS load_end_date,
    business_key, origin, updated_at
FROM loaded JOIN source_tables USING (source_table)
