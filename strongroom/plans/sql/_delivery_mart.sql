delivery_lines AS (
    SELECT s.business_key AS shipment, s.f['created_date'].ts::DATE AS shipment_date,
        w.target AS warehouse_code, o.target AS order_id, u.target AS user_id,
        q.f['quantity'].int AS quantity,
        epoch_us(s.f['dispatched_date'].ts) - epoch_us(s.f['created_date'].ts) AS micros,
        s.f['actual_delivery_date'].ts > s.f['estimated_delivery_date'].ts AS is_late
    FROM (FROM current_versions WHERE source_table = 'shipments') s
    LEFT JOIN links w ON w.link_name = 'link_shipment_warehouse' AND w.business_key = s.business_key
    LEFT JOIN links o ON o.link_name = 'link_shipment_order' AND o.business_key = s.business_key
    LEFT JOIN links u ON u.link_name = 'link_order_user' AND u.business_key = o.target
    LEFT JOIN links i ON i.link_name = 'link_order_item' AND i.business_key = o.target
    LEFT JOIN current_versions q ON q.source_table = 'order_items' AND q.key = [o.target, i.target]
),
delivery_mart AS (
    SELECT shipment_date, warehouse_code,
        abs(unhex(md5(coalesce(warehouse_code, 'UNKNOWN'))[:8])::BIT::INT::BIGINT) AS warehouse_id,
        coalesce(f['warehouse_name'].text, warehouse_code, 'Unknown Warehouse') AS warehouse_name,
        count(DISTINCT order_id) AS order_count,
        coalesce(sum(quantity), 0)::BIGINT AS total_shipment_qty,
        sum(micros)::DOUBLE / 60000000 / count(micros) AS avg_processing_time_min,
        count(DISTINCT shipment) FILTER (is_late) AS delayed_orders_count,
        count(DISTINCT user_id) AS unique_customers_count
    FROM delivery_lines
    LEFT JOIN current_versions ON source_table = 'warehouses' AND business_key = warehouse_code
    WHERE shipment_date IS NOT NULL
    GROUP BY ALL
)
