SELECT order_external_id,
    min(total_amount - (subtotal + tax_amount + shipping_cost - discount_amount))::DECIMAL(38, 2)
        AS total_gap,
    (min(subtotal) - coalesce(sum(total_price), 0))::DECIMAL(38, 2) AS subtotal_gap,
    count(order_item_id) AS line_count,
    count(*) FILTER (total_price != quantity * unit_price::DECIMAL(25, 2)) AS bad_lines
FROM shop_orders LEFT JOIN order_items USING (order_external_id)
GROUP BY order_external_id
HAVING total_gap != 0 OR subtotal_gap != 0 OR bad_lines > 0 OR line_count = 0
