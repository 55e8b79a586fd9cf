WITH days AS (
    SELECT created_date::DATE AS shipment_date, origin_warehouse_code AS warehouse_code,
        count(DISTINCT order_external_id) AS order_count,
        count(*) FILTER (actual_delivery_date > estimated_delivery_date) AS delayed_orders_count
    FROM shipments GROUP BY ALL
)
SELECT shipment_date, warehouse_code, coalesce(warehouse_name, warehouse_code) AS warehouse_name,
    (row_number() OVER (PARTITION BY shipment_date ORDER BY order_count DESC, warehouse_code))::INT
        AS position,
    order_count, delayed_orders_count
FROM days LEFT JOIN warehouses USING (warehouse_code)
ORDER BY shipment_date DESC, position
