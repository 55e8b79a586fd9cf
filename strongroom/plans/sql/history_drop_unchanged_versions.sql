WITH {{changes}},
described AS (
    SELECT hub_key AS hub_product_key, load_date, load_end_date, struct_pack(
            product_name := f['product_name'].text,
            category := f['category'].text,
            brand := f['brand'].text,
            weight_grams := f['weight_grams'].int,
            dimensions_length_cm := f['dimensions_length_cm'].amount::DECIMAL(8, 2),
            dimensions_width_cm := f['dimensions_width_cm'].amount::DECIMAL(8, 2),
            dimensions_height_cm := f['dimensions_height_cm'].amount::DECIMAL(8, 2),
            is_active := f['is_active'].flag) AS description,
        row_number() OVER (PARTITION BY hub_key ORDER BY load_date)
            - row_number() OVER (PARTITION BY hub_key, description ORDER BY load_date) AS run
    FROM versions WHERE source_table = 'products'
),
runs AS (
    SELECT hub_product_key, description, run, min(load_date) AS first_load,
        arg_max_null(load_end_date, load_date) AS load_end_date, count(*) AS versions_merged
    FROM described GROUP BY ALL
)
SELECT hub_product_key, first_load AS load_date, load_end_date, description.*, versions_merged
FROM runs
