exported_entities(source_table, business_key, updated_at) AS (
    SELECT 'users', user_external_id, updated_at FROM shop_users
    UNION ALL SELECT 'user_addresses', address_external_id, updated_at FROM user_addresses
    UNION ALL SELECT 'orders', order_external_id, updated_at FROM shop_orders
    UNION ALL SELECT 'products', product_sku, updated_at FROM products
    UNION ALL SELECT 'shipments', shipment_external_id, updated_at FROM shipments
    UNION ALL SELECT 'warehouses', warehouse_code, updated_at FROM warehouses
    UNION ALL SELECT 'pickup_points', pickup_point_code, updated_at FROM pickup_points
)
