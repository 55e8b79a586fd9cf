SELECT order_external_id, shipment_external_id,
    CASE WHEN shipment_external_id IS NULL THEN 'no_shipment'
        WHEN order_date IS NULL THEN 'no_order' ELSE 'matched' END AS match_state,
    user_external_id, order_date, created_date,
    (epoch_us(created_date) - epoch_us(order_date)) / 60000000 AS wait_minutes
FROM shop_orders FULL JOIN shipments USING (order_external_id)
