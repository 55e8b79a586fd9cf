WITH {{exported_items}}
SELECT created_date::DATE AS shipment_date, origin_warehouse_code AS warehouse_code,
    abs(unhex(md5(origin_warehouse_code)[:8])::BIT::INT::BIGINT) AS warehouse_id,
    coalesce(warehouse_name, origin_warehouse_code) AS warehouse_name,
    count(DISTINCT order_external_id) AS order_count,
    coalesce(sum(quantity), 0)::BIGINT AS total_shipment_qty,
    sum(epoch_us(dispatched_date) - epoch_us(created_date))::DOUBLE / 60000000
        / count(dispatched_date) AS avg_processing_time_min,
    count(DISTINCT shipment_external_id) FILTER (s.actual_delivery_date > estimated_delivery_date)
        AS delayed_orders_count,
    count(DISTINCT user_external_id) AS unique_customers_count,
    created_date::DATE BETWEEN '2025-01-07' AND '2025-01-14' AS refreshed
FROM shipments s
LEFT JOIN exported_items USING (order_external_id)
LEFT JOIN shop_orders USING (order_external_id)
LEFT JOIN warehouses w ON w.warehouse_code = origin_warehouse_code
WHERE refreshed OR s.updated_at < '2025-01-04'
GROUP BY ALL
