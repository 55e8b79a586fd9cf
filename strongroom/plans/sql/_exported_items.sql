exported_items AS (
    SELECT i.*, coalesce(o.order_date, i.created_at)::DATE AS purchase_date
    FROM order_items i LEFT JOIN shop_orders o USING (order_external_id)
    QUALIFY order_item_id = min(order_item_id) OVER (PARTITION BY order_external_id, product_sku)
)
