WITH {{changes}},
destinations AS (
    SELECT *, f['destination_type'].text AS destination_type,
        f['destination_pickup_point_code'].text IS NOT NULL AS has_point,
        f['destination_address_external_id'].text IS NOT NULL AS has_address
    FROM versions WHERE source_table = 'shipments'
)
SELECT business_key AS shipment_external_id, load_date, destination_type,
    CASE WHEN has_point != has_address THEN 'wrong_kind' WHEN has_point THEN 'both'
        ELSE 'neither' END AS problem,
    load_end_date IS NULL AS is_latest
FROM destinations
WHERE (destination_type = 'pickup_point' AND (has_address OR NOT has_point))
    OR (destination_type = 'address' AND (has_point OR NOT has_address))
