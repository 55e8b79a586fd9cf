WITH {{exported_items}}
SELECT purchase_date, product_sku, abs(unhex(md5(product_sku)[:8])::BIT::INT::BIGINT) AS product_id,
    max(coalesce(product_name, product_name_snapshot)) AS product_name,
    max(coalesce(category, product_category_snapshot)) AS category,
    abs(unhex(md5(max(coalesce(brand, product_brand_snapshot)))[:8])::BIT::INT::BIGINT)
        AS supplier_id,
    max(coalesce(brand, product_brand_snapshot)) AS supplier_name,
    sum(quantity)::BIGINT AS purchase_qty, sum(total_price) AS total_purchase_amount,
    sum(unit_price)::DOUBLE / count(*) AS avg_unit_price
FROM exported_items LEFT JOIN products USING (product_sku)
GROUP BY purchase_date, product_sku
