WITH {{changes}},
{{current_items}},
earlier AS (
    FROM changes WHERE NOT is_bare AND broker_ts < '2025-01-01'
    QUALIFY row_number()
        OVER (PARTITION BY source_table, key ORDER BY change_time DESC, log_place) = 1
),
stored AS (
    SELECT coalesce(o.f['order_date'].ts, i.f['created_at'].ts, i.change_time)::DATE
        AS purchase_date,
        i.key[2] AS product_sku, sum(coalesce(i.f['quantity'].int, 0))::BIGINT AS old_qty,
        sum(coalesce(i.f['total_price'].money, 0)) AS old_amount
    FROM (FROM earlier WHERE source_table = 'order_items') i
    LEFT JOIN (FROM earlier WHERE source_table = 'orders') o USING (business_key)
    GROUP BY ALL
),
fresh AS (
    SELECT purchase_date, product_sku, sum(coalesce(f['quantity'].int, 0))::BIGINT AS purchase_qty,
        sum(coalesce(f['total_price'].money, 0)) AS total_purchase_amount
    FROM current_items GROUP BY ALL
)
SELECT purchase_date, product_sku,
    CASE WHEN old_qty IS NULL THEN 'insert' WHEN purchase_qty IS NULL THEN 'delete'
        ELSE 'update' END AS action,
    old_qty, old_amount, purchase_qty, total_purchase_amount
FROM stored FULL JOIN fresh USING (purchase_date, product_sku)
WHERE (old_qty, old_amount) IS DISTINCT FROM (purchase_qty, total_purchase_amount)
