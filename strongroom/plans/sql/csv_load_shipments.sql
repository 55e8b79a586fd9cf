WITH csv_defaults(column_name, fallback) AS (SELECT NULL::VARCHAR, NULL::VARCHAR),
{{csv_verdicts}}
SELECT file_name, record_no,
    f['shipment_external_id'] AS shipment_external_id,
    f['order_external_id'] AS order_external_id,
    f['tracking_number'] AS tracking_number,
    f['status'] AS status,
    f['weight_grams']::INT AS weight_grams,
    f['volume_cubic_cm']::INT AS volume_cubic_cm,
    f['package_count']::INT AS package_count,
    f['origin_warehouse_code'] AS origin_warehouse_code,
    f['destination_type'] AS destination_type,
    f['destination_pickup_point_code'] AS destination_pickup_point_code,
    f['destination_address_external_id'] AS destination_address_external_id,
    f['created_date']::TIMESTAMP AS created_date,
    f['dispatched_date']::TIMESTAMP AS dispatched_date,
    f['estimated_delivery_date']::TIMESTAMP AS estimated_delivery_date,
    f['actual_delivery_date']::TIMESTAMP AS actual_delivery_date,
    f['delivery_notes'] AS delivery_notes,
    f['recipient_name'] AS recipient_name,
    f['delivery_signature'] AS delivery_signature,
    f['effective_from']::TIMESTAMP AS effective_from,
    f['effective_to']::TIMESTAMP AS effective_to,
    f['is_current']::BOOLEAN AS is_current,
    f['created_at']::TIMESTAMP AS created_at,
    f['updated_at']::TIMESTAMP AS updated_at,
    f['created_by'] AS created_by,
    f['updated_by'] AS updated_by
FROM csv_verdicts WHERE source_table = 'shipments' AND reason IS NULL
