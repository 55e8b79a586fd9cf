WITH {{exported_items}}
SELECT purchase_date,
    (row_number() OVER (PARTITION BY purchase_date ORDER BY sum(total_price) DESC,
        product_sku))::INT
        AS position,
    product_sku, sum(quantity)::BIGINT AS purchase_qty, sum(total_price) AS total_purchase_amount,
    sum(sum(total_price)) OVER (PARTITION BY purchase_date) AS day_amount
FROM exported_items GROUP BY purchase_date, product_sku
QUALIFY position <= 10
ORDER BY purchase_date DESC, position
