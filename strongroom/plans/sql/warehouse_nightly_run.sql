WITH {{changes}},
{{links}},
{{placeholders}},
{{financial_versions}},
{{price_versions}},
{{logged_events}},
{{purchase_mart}},
{{delivery_mart}},
satellites(source_table, table_name) AS (VALUES
    ('users', 'sat_user_details'),
    ('user_addresses', 'sat_user_address_details'),
    ('user_status_history', 'sat_user_status_history'),
    ('orders', 'sat_order_details'),
    ('amounts', 'sat_order_financial'),
    ('products', 'sat_product_details'),
    ('prices', 'sat_product_price'),
    ('order_items', 'sat_order_item_details'),
    ('order_status_history', 'sat_order_status_history'),
    ('shipments', 'sat_shipment_details'),
    ('warehouses', 'sat_warehouse_details'),
    ('pickup_points', 'sat_pickup_point_details'),
    ('shipment_movements', 'sat_shipment_movement_details'),
    ('shipment_status_history', 'sat_shipment_status_history')
),
satellite_rows(source_table, key, moment) AS (
    SELECT source_table, key, load_date FROM versions
    WHERE hub_name IS NOT NULL OR source_table = 'order_items'
    UNION SELECT 'amounts', key, load_date FROM financial_versions
    UNION SELECT 'prices', key, load_date FROM price_versions
    UNION SELECT source_table, key, event_time FROM logged_events
    WHERE serial_id IN ('history_id', 'movement_id')
    UNION SELECT 'order_status_history', [order_external_id], changed_at
    FROM order_status_history WHERE order_external_id != ''
    UNION SELECT 'shipment_movements', [shipment_external_id], movement_datetime
    FROM shipment_movements WHERE shipment_external_id != ''
),
counts(table_name, layer, n) AS (
    SELECT 'hub_source_system', 'hub', 3
    UNION ALL SELECT hub_name, 'hub', 0 FROM source_tables
    UNION ALL SELECT hub_name, 'hub', count(DISTINCT hub_key) FROM changes GROUP BY hub_name
    UNION ALL SELECT hub_name, 'hub', 1 FROM placeholders
    UNION ALL SELECT link_name, 'link', 0 FROM link_rules
    UNION ALL SELECT link_name, 'link', 1 FROM links
    UNION ALL SELECT table_name, 'satellite', count(key)
    FROM satellites LEFT JOIN satellite_rows USING (source_table) GROUP BY table_name
    UNION ALL SELECT 'purchase_analytics', 'mart',
        IF(count(*) = count(DISTINCT (purchase_date, product_id, supplier_id)), count(*), 0)
    FROM purchase_mart
    UNION ALL SELECT 'warehouse_delivery', 'mart',
        IF(count(*) = count(DISTINCT (shipment_date, warehouse_id)), count(*), 0)
    FROM delivery_mart
)
SELECT table_name, layer, sum(n)::BIGINT AS row_count, 0::BIGINT AS orphan_rows
FROM counts WHERE table_name IS NOT NULL GROUP BY ALL
