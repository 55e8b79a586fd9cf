{{current_items}},
purchase_groups AS (
    SELECT purchase_date, product_sku,
        max(coalesce(p.f['product_name'].text, i.f['product_name_snapshot'].text, product_sku))
            AS product_name,
        max(coalesce(p.f['category'].text, i.f['product_category_snapshot'].text, 'Unknown'))
            AS category,
        coalesce(max(p.f['brand'].text), max(i.f['product_brand_snapshot'].text), 'UNKNOWN')
            AS brand,
        max(coalesce(p.f['brand'].text, i.f['product_brand_snapshot'].text, 'Unknown'))
            AS supplier_name,
        sum(coalesce(i.f['quantity'].int, 0))::BIGINT AS purchase_qty,
        sum(coalesce(i.f['total_price'].money, 0)) AS total_purchase_amount,
        sum(coalesce(i.f['unit_price'].money, 0))::DOUBLE / count(*) AS avg_unit_price
    FROM current_items i
    LEFT JOIN current_versions p ON p.source_table = 'products' AND p.business_key = product_sku
    GROUP BY ALL
),
purchase_mart AS (
    SELECT purchase_date, product_sku, abs(unhex(md5(product_sku)[:8])::BIT::INT::BIGINT)
        AS product_id,
        product_name, category, abs(unhex(md5(brand)[:8])::BIT::INT::BIGINT) AS supplier_id,
            supplier_name,
        purchase_qty, total_purchase_amount, avg_unit_price
    FROM purchase_groups
)
