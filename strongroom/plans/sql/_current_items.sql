current_items AS (
    SELECT i.key[2] AS product_sku, i.f,
        coalesce(o.f['order_date'].ts, i.f['created_at'].ts, i.change_time)::DATE AS purchase_date
    FROM (FROM current_versions WHERE source_table = 'order_items') i
    LEFT JOIN (FROM current_versions WHERE source_table = 'orders') o USING (business_key)
)
