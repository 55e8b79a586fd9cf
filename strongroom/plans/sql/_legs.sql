scans AS (
    SELECT * FROM shipment_movements
    QUALIFY movement_id = min(movement_id)
        OVER (PARTITION BY shipment_external_id, movement_datetime)
),
legs AS (
    SELECT shipment_external_id, location_code AS from_location,
        lead(location_code) OVER w AS to_location,
        epoch_us(lead(movement_datetime) OVER w) - epoch_us(movement_datetime) AS micros
    FROM scans WINDOW w AS (PARTITION BY shipment_external_id ORDER BY movement_datetime)
    QUALIFY from_location != to_location
)
