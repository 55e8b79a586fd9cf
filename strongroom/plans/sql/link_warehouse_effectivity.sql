WITH {{changes}},
moves AS (
    SELECT hub_key, load_date, f['origin_warehouse_code'].text AS code
    FROM versions WHERE source_table = 'shipments' AND code != ''
    QUALIFY code IS DISTINCT FROM lag(code) OVER (PARTITION BY hub_key ORDER BY load_date)
)
SELECT hub_key AS hub_shipment_key, load_date AS valid_from,
    lead(load_date) OVER (PARTITION BY hub_key ORDER BY load_date) AS valid_to,
    md5(code || '|logistics_service') AS hub_warehouse_key, code AS warehouse_code
FROM moves
