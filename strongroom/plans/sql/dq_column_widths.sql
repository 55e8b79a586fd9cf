WITH exported(table_name, content) AS (
    SELECT 'shop_users', to_json(t) FROM shop_users t
    UNION ALL SELECT 'user_addresses', to_json(t) FROM user_addresses t
    UNION ALL SELECT 'shop_orders', to_json(t) FROM shop_orders t
    UNION ALL SELECT 'products', to_json(t) FROM products t
    UNION ALL SELECT 'shipments', to_json(t) FROM shipments t
    UNION ALL SELECT 'warehouses', to_json(t) FROM warehouses t
    UNION ALL SELECT 'pickup_points', to_json(t) FROM pickup_points t
    UNION ALL SELECT 'order_items', to_json(t) FROM order_items t
    UNION ALL SELECT 'order_status_history', to_json(t) FROM order_status_history t
    UNION ALL SELECT 'shipment_movements', to_json(t) FROM shipment_movements t
),
widths AS (
    SELECT DISTINCT table_name, column_name, CASE
        WHEN column_name = 'currency' THEN 3
        WHEN column_name = 'postal_code' THEN 20
        WHEN column_name IN ('status', 'old_status', 'new_status', 'phone', 'contact_phone',
            'address_type', 'apartment', 'delivery_type', 'payment_method', 'payment_status',
            'destination_type', 'movement_type', 'location_type') THEN 50
        WHEN column_name IN ('country', 'region', 'city', 'warehouse_type', 'pickup_point_type')
        THEN 100 ELSE 255 END AS max_allowed
    FROM information_schema.columns
    WHERE data_type = 'VARCHAR' AND column_name NOT IN ('notes', 'delivery_notes', 'ip_address')
        AND table_name IN ('shop_users', 'user_addresses', 'shop_orders', 'products', 'shipments',
            'warehouses', 'pickup_points', 'order_items', 'order_status_history',
            'shipment_movements')
)
SELECT table_name, column_name, max_allowed,
    count(*) FILTER (len(content->>column_name) > max_allowed) AS too_long,
    max(len(content->>column_name))::INT AS max_length
FROM widths LEFT JOIN exported USING (table_name) GROUP BY ALL
