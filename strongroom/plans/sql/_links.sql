link_rules(link_name, source_table, column_name, target_system, key_is_left) AS (VALUES
    ('link_user_address', 'user_addresses', 'user_external_id', 'user_service', false),
    ('link_order_user', 'orders', 'user_external_id', 'user_service', true),
    ('link_order_address', 'orders', 'delivery_address_external_id', 'user_service', true),
    ('link_order_item', 'order_items', 'product_sku', 'order_service', true),
    ('link_shipment_order', 'shipments', 'order_external_id', 'order_service', true),
    ('link_shipment_warehouse', 'shipments', 'origin_warehouse_code', 'logistics_service', true),
    ('link_shipment_pickup_point', 'shipments', 'destination_pickup_point_code',
        'logistics_service', true),
    ('link_shipment_address', 'shipments', 'destination_address_external_id', 'user_service', true)
),
links AS (
    SELECT DISTINCT link_name, business_key, coalesce(key[2], f[column_name].text) AS target,
        IF(key_is_left, hub_key, md5(target || '|' || target_system)) AS left_hub_key,
        IF(key_is_left, md5(target || '|' || target_system), hub_key) AS right_hub_key
    FROM changes JOIN link_rules USING (source_table)
    WHERE target != ''
)
