entity_columns(column_name, entity) AS (VALUES
    ('user_external_id', 'users'),
    ('order_external_id', 'orders'),
    ('product_sku', 'products'),
    ('shipment_external_id', 'shipments'),
    ('delivery_address_external_id', 'user_addresses'),
    ('destination_address_external_id', 'user_addresses'),
    ('origin_warehouse_code', 'warehouses'),
    ('destination_pickup_point_code', 'pickup_points')
),
mentions(referrer, entity, business_key) AS (
    SELECT source_table, entity, IF(is_key, key[place], f[column_name].text)
    FROM changes JOIN source_columns USING (source_table) JOIN entity_columns USING (column_name)
    UNION SELECT 'order_status_history', 'orders', order_external_id FROM order_status_history
    UNION SELECT 'shipment_movements', 'shipments', shipment_external_id FROM shipment_movements
),
placeholders AS (
    SELECT hub_name, md5(business_key || '|' || system) AS hub_key, business_key,
        count(DISTINCT referrer)::INT AS referrers
    FROM mentions m JOIN source_tables ON source_table = entity
    WHERE business_key != '' AND NOT EXISTS (
        FROM changes c WHERE c.source_table = m.entity AND c.business_key = m.business_key)
    GROUP BY ALL
)
