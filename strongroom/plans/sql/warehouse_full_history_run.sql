WITH logged AS (
    WITH {{changes}}
    SELECT source_table, key, business_key, NULL AS hub_key, change_time, log_place, is_bare, f
    FROM changes WHERE change_time > '2025-01-15'
),
{{exported_items}},
exported(source_table, key, image) AS (
    SELECT 'orders', [order_external_id], to_json(t) FROM shop_orders t
    UNION ALL SELECT 'order_items', [order_external_id, product_sku], to_json(t)
        FROM exported_items t
    UNION ALL SELECT 'products', [product_sku], to_json(t) FROM products t
    UNION ALL SELECT 'shipments', [shipment_external_id], to_json(t) FROM shipments t
    UNION ALL SELECT 'warehouses', [warehouse_code], to_json(t) FROM warehouses t
),
-- An exported row counts as a change at the time of the export.
changes AS MATERIALIZED (
    FROM logged
    UNION ALL BY NAME
    SELECT source_table, key, key[1] AS business_key, TIMESTAMP '2025-01-15' AS change_time,
        0 AS log_place, false AS is_bare,
        map_from_entries(list_transform(json_keys(image), lambda c: (c, struct_pack(
            sent := (image->>c), text := (image->>c), "int" := try_cast(image->>c AS INT),
            flag := NULL::BOOLEAN, ts := try_cast(image->>c AS TIMESTAMP), "date" := NULL::DATE,
            amount := NULL::DECIMAL(20, 8), money := try_cast(image->>c AS DECIMAL(15, 2)))))) AS f
    FROM exported WHERE NOT list_contains(key, '')
),
current_versions AS (
    FROM changes WHERE NOT is_bare
    QUALIFY row_number()
        OVER (PARTITION BY source_table, key ORDER BY change_time DESC, log_place) = 1
),
{{links}},
{{purchase_mart}},
{{delivery_mart}},
both_marts AS (
    SELECT purchase_date AS business_date, * FROM purchase_mart
    UNION ALL BY NAME
    SELECT shipment_date AS business_date, * FROM delivery_mart
)
SELECT business_date, count(purchase_date) AS purchase_rows,
    coalesce(sum(purchase_qty), 0)::BIGINT AS purchase_qty,
    coalesce(sum(total_purchase_amount), 0) AS total_purchase_amount,
    count(shipment_date) AS delivery_rows,
    coalesce(sum(order_count), 0)::BIGINT AS order_count,
    coalesce(sum(total_shipment_qty), 0)::BIGINT AS total_shipment_qty,
    coalesce(sum(delayed_orders_count), 0)::BIGINT AS delayed_orders_count,
    coalesce(sum(unique_customers_count), 0)::BIGINT AS unique_customers_count
FROM both_marts GROUP BY ALL
