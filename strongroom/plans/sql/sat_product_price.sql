WITH {{changes}},
{{price_versions}}
SELECT hub_key AS hub_product_key, load_date,
    lead(load_date) OVER (PARTITION BY hub_key ORDER BY load_date) AS load_end_date,
    'dmp-service' AS record_source,
    f['price'].money AS price,
    f['currency'].text AS currency,
    f['effective_from'].ts AS effective_from,
    f['effective_to'].ts AS effective_to,
    f['is_current'].flag AS is_current
FROM price_versions
