WITH {{exported_entities}},
children(child_table, child_column, parent, value) AS (
    SELECT 'user_addresses', 'user_external_id', 'users',
        user_external_id FROM user_addresses
    UNION ALL SELECT 'shop_orders', 'user_external_id', 'users',
        user_external_id FROM shop_orders
    UNION ALL SELECT 'order_items', 'order_external_id', 'orders',
        order_external_id FROM order_items
    UNION ALL SELECT 'order_status_history', 'order_external_id', 'orders',
        order_external_id FROM order_status_history
    UNION ALL SELECT 'shipments', 'order_external_id', 'orders',
        order_external_id FROM shipments
    UNION ALL SELECT 'order_items', 'product_sku', 'products',
        product_sku FROM order_items
    UNION ALL SELECT 'shop_orders', 'delivery_address_external_id', 'user_addresses',
        delivery_address_external_id FROM shop_orders
    UNION ALL SELECT 'shipments', 'destination_address_external_id', 'user_addresses',
        destination_address_external_id FROM shipments
    UNION ALL SELECT 'shipments', 'origin_warehouse_code', 'warehouses',
        origin_warehouse_code FROM shipments
    UNION ALL SELECT 'shipments', 'destination_pickup_point_code', 'pickup_points',
        destination_pickup_point_code FROM shipments
    UNION ALL SELECT 'shipment_movements', 'shipment_external_id', 'shipments',
        shipment_external_id FROM shipment_movements
),
spellings AS (
    SELECT DISTINCT source_table,
        translate(business_key, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS folded
    FROM exported_entities
)
SELECT child_table, child_column, value AS missing_value, count(*) AS row_count,
    folded IS NOT NULL AS case_only
FROM children ANTI JOIN exported_entities e ON e.source_table = parent AND business_key = value
LEFT JOIN spellings s ON s.source_table = parent
    AND folded = translate(value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
WHERE value IS NOT NULL GROUP BY ALL
