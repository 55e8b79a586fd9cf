WITH {{changes}}
SELECT hub_key AS hub_product_key, load_date, load_end_date, 'dmp-service' AS record_source,
    f['product_name'].text AS product_name,
    f['category'].text AS category,
    f['brand'].text AS brand,
    f['weight_grams'].int AS weight_grams,
    f['dimensions_length_cm'].amount::DECIMAL(8, 2) AS dimensions_length_cm,
    f['dimensions_width_cm'].amount::DECIMAL(8, 2) AS dimensions_width_cm,
    f['dimensions_height_cm'].amount::DECIMAL(8, 2) AS dimensions_height_cm,
    f['is_active'].flag AS is_active,
    f['effective_from'].ts AS effective_from,
    f['effective_to'].ts AS effective_to,
    f['is_current'].flag AS is_current,
    f['created_at'].ts AS created_at,
    f['updated_at'].ts AS updated_at,
    f['created_by'].text AS created_by,
    f['updated_by'].text AS updated_by
FROM versions WHERE source_table = 'products'
