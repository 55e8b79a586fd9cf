WITH keyed(table_name, row_id, parent_id, product_sku, event_time, content) AS (
    SELECT 'order_items', order_item_id, order_external_id, product_sku, NULL::TIMESTAMP,
        json_array(*COLUMNS(* EXCLUDE order_item_id)) FROM order_items
    UNION ALL SELECT 'order_status_history', history_id, order_external_id, NULL, changed_at,
        json_array(*COLUMNS(* EXCLUDE history_id)) FROM order_status_history
    UNION ALL SELECT 'shipment_movements', movement_id, shipment_external_id, NULL,
        movement_datetime, json_array(*COLUMNS(* EXCLUDE movement_id)) FROM shipment_movements
)
SELECT table_name, min(row_id) AS first_row_id, parent_id, product_sku, event_time,
    count(*) AS row_count, count(DISTINCT content) > 1 AS conflicting
FROM keyed GROUP BY ALL HAVING row_count > 1
