WITH {{changes}},
{{logged_events}},
exported AS (
    SELECT md5(shipment_external_id || '|logistics_service') AS hub_shipment_key, movement_datetime,
        TIMESTAMP '2025-01-15' AS load_date, 'dmp-service' AS record_source,
        movement_type, location_type, location_code, operator_name, notes, latitude, longitude,
        created_at, created_by
    FROM shipment_movements WHERE shipment_external_id != ''
    QUALIFY movement_id = min(movement_id)
        OVER (PARTITION BY shipment_external_id, movement_datetime)
)
FROM exported
UNION ALL
SELECT hub_key, event_time, change_time, 'dmp-service',
    f['movement_type'].text AS movement_type,
    f['location_type'].text AS location_type,
    f['location_code'].text AS location_code,
    f['operator_name'].text AS operator_name,
    f['notes'].text AS notes,
    f['latitude'].amount::DECIMAL(10, 8) AS latitude,
    f['longitude'].amount::DECIMAL(11, 8) AS longitude,
    f['created_at'].ts AS created_at,
    f['created_by'].text AS created_by
FROM logged_events
ANTI JOIN exported ON hub_shipment_key = hub_key AND movement_datetime = event_time
WHERE source_table = 'shipment_movements'
