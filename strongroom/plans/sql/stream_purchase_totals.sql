WITH {{changes}},
{{current_items}}
SELECT purchase_date, product_sku, count(*) AS item_count,
    sum(coalesce(f['quantity'].int, 0))::BIGINT AS purchase_qty,
    sum(coalesce(f['total_price'].money, 0)) AS total_purchase_amount
FROM current_items GROUP BY ALL
