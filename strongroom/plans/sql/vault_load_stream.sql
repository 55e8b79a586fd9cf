WITH {{changes}}
SELECT source_table, hub_key, load_date, load_end_date, business_key, system AS source_system_id,
    'dmp-service' AS record_source, f['updated_at'].ts AS updated_at,
    f['updated_by'].text AS updated_by
FROM versions WHERE hub_name IS NOT NULL
