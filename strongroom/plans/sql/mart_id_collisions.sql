WITH texts(id_kind, source_text) AS (
    SELECT 'product', product_sku FROM products
    UNION SELECT 'product', product_sku FROM order_items
    UNION SELECT 'supplier', brand FROM products
    UNION SELECT 'supplier', product_brand_snapshot FROM order_items
    UNION SELECT 'warehouse', warehouse_code FROM warehouses
    UNION SELECT 'warehouse', origin_warehouse_code FROM shipments
)
SELECT *, abs(unhex(md5(source_text)[:8])::BIT::INT::BIGINT) AS mart_id,
    count(*) OVER (PARTITION BY id_kind, mart_id) AS text_count
FROM texts QUALIFY text_count > 1
