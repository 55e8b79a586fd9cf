WITH {{legs}}
SELECT from_location, to_location, count(*) AS legs,
    count(DISTINCT shipment_external_id) AS shipments,
    sum(micros)::DOUBLE / 3600000000 / count(*) AS avg_hours, max(micros) / 3600000000 AS max_hours
FROM legs GROUP BY ALL
