WITH {{changes}},
in_force AS (
    FROM versions WHERE load_date <= '2025-01-01' AND coalesce(load_end_date > '2025-01-01', true)
)
SELECT s.business_key AS shipment_external_id, s.load_date, s.load_end_date,
    s.f['status'].text AS status, s.f['origin_warehouse_code'].text AS origin_warehouse_code,
    w.f['warehouse_name'].text AS warehouse_name, s.f['dispatched_date'].ts AS dispatched_date,
    s.f['estimated_delivery_date'].ts AS estimated_delivery_date
FROM (FROM in_force WHERE source_table = 'shipments') s
LEFT JOIN (FROM in_force WHERE source_table = 'warehouses') w
    ON w.business_key = s.f['origin_warehouse_code'].text
