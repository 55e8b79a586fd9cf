WITH {{messages}}
SELECT hub_name, hub_key, business_key, system AS source_system_id,
    md5(system) AS hub_source_system_key, 'dmp-service' AS record_source,
    min(change_time) AS load_date
FROM messages WHERE kind = 'change' AND hub_name IS NOT NULL GROUP BY ALL
UNION
SELECT 'hub_source_system', md5(system), system, system, md5(system), 'system_init',
    TIMESTAMP '1970-01-01'
FROM source_tables
