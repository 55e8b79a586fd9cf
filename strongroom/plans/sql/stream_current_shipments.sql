WITH {{changes}}
SELECT business_key AS shipment_external_id, load_date,
    f['status'].text AS status,
    f['origin_warehouse_code'].text AS origin_warehouse_code,
    f['estimated_delivery_date'].ts AS estimated_delivery_date,
    f['actual_delivery_date'].ts AS actual_delivery_date,
    coalesce(actual_delivery_date > estimated_delivery_date, false) AS is_late
FROM current_versions WHERE source_table = 'shipments'
