WITH RECURSIVE {{legs}},
routes AS MATERIALIZED (SELECT DISTINCT from_location, to_location FROM legs),
reached(warehouse_code, location_code, hops) USING KEY (warehouse_code, location_code) AS (
    SELECT warehouse_code, warehouse_code, 0 FROM warehouses
    UNION ALL
    SELECT DISTINCT r.warehouse_code, to_location, r.hops + 1
    FROM reached r JOIN routes ON from_location = r.location_code
    ANTI JOIN recurring.reached known
        ON known.warehouse_code = r.warehouse_code AND known.location_code = to_location
)
FROM reached
