SELECT md5(order_external_id || '|order_service') AS hub_order_key,
    md5(o.user_external_id || '|user_service') AS hub_user_key, shipment_external_id,
    origin_warehouse_code AS warehouse_code, w.city AS origin_city, destination_type,
    CASE destination_type WHEN 'pickup_point' THEN p.city WHEN 'address' THEN a.city END
        AS destination_city,
    CASE destination_type WHEN 'pickup_point' THEN p.country WHEN 'address' THEN a.country END
        AS destination_country
FROM shop_orders o LEFT JOIN shipments USING (order_external_id)
LEFT JOIN warehouses w ON w.warehouse_code = origin_warehouse_code
LEFT JOIN pickup_points p ON pickup_point_code = destination_pickup_point_code
LEFT JOIN user_addresses a ON address_external_id = destination_address_external_id
