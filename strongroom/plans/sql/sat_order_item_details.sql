WITH {{changes}}
SELECT hub_key AS hub_order_key, md5(key[2] || '|order_service') AS hub_product_key,
    md5(hub_order_key || '|' || hub_product_key) AS link_order_item_key,
    load_date, load_end_date, 'dmp-service' AS record_source,
    f['quantity'].int AS quantity,
    f['unit_price'].money AS unit_price,
    f['total_price'].money AS total_price,
    f['product_name_snapshot'].text AS product_name_snapshot,
    f['product_category_snapshot'].text AS product_category_snapshot,
    f['product_brand_snapshot'].text AS product_brand_snapshot,
    f['created_at'].ts AS created_at,
    f['updated_at'].ts AS updated_at,
    f['created_by'].text AS created_by,
    f['updated_by'].text AS updated_by
FROM versions WHERE source_table = 'order_items'
