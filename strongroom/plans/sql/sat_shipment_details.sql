WITH {{changes}}
SELECT hub_key AS hub_shipment_key, load_date, load_end_date, 'dmp-service' AS record_source,
    f['tracking_number'].text AS tracking_number,
    f['status'].text AS status,
    f['weight_grams'].int AS weight_grams,
    f['volume_cubic_cm'].int AS volume_cubic_cm,
    f['package_count'].int AS package_count,
    f['destination_type'].text AS destination_type,
    f['created_date'].ts AS created_date,
    f['dispatched_date'].ts AS dispatched_date,
    f['estimated_delivery_date'].ts AS estimated_delivery_date,
    f['actual_delivery_date'].ts AS actual_delivery_date,
    f['delivery_notes'].text AS delivery_notes,
    f['recipient_name'].text AS recipient_name,
    f['delivery_signature'].text AS delivery_signature,
    f['effective_from'].ts AS effective_from,
    f['effective_to'].ts AS effective_to,
    f['is_current'].flag AS is_current,
    f['created_at'].ts AS created_at,
    f['updated_at'].ts AS updated_at,
    f['created_by'].text AS created_by,
    f['updated_by'].text AS updated_by
FROM versions WHERE source_table = 'shipments'
