WITH {{changes}}
SELECT order_item_id, product_sku, unit_price, load_date AS price_load_date,
    f['price'].money AS list_price, (unit_price - list_price)::DECIMAL(16, 2) AS price_gap
FROM order_items ASOF LEFT JOIN (FROM versions WHERE source_table = 'products')
    ON business_key = product_sku AND created_at >= load_date
