WITH sent AS (
    SELECT *, created_date::DATE AS shipment_date, origin_warehouse_code AS warehouse_code,
        row_number() OVER (PARTITION BY shipment_date, warehouse_code, order_external_id) AS nth
    FROM shipments
),
quantities AS (SELECT order_external_id, sum(quantity) AS quantity FROM order_items GROUP BY ALL)
SELECT shipment_date, warehouse_code, count(*) AS shipment_count,
    count(DISTINCT order_external_id) AS order_count,
    coalesce(sum(quantity) FILTER (nth = 1), 0)::BIGINT AS total_order_qty,
    sum(epoch_us(dispatched_date) - epoch_us(created_date))::DOUBLE / 60000000
        / count(dispatched_date) AS avg_processing_time_min,
    sum(epoch_us(dispatched_date) - epoch_us(order_date))::DOUBLE / 60000000
        / count(dispatched_date - order_date) AS avg_order_to_dispatch_min,
    count(DISTINCT order_external_id) FILTER (sent.actual_delivery_date > estimated_delivery_date)
        AS delayed_orders_count,
    count(DISTINCT user_external_id) AS unique_customers_count
FROM sent
LEFT JOIN quantities USING (order_external_id)
LEFT JOIN shop_orders USING (order_external_id)
GROUP BY ALL
