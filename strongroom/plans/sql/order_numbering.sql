SELECT order_external_id,
    row_number() OVER (ORDER BY order_date, user_external_id, order_external_id) AS sequence_no,
    printf('ORD-%08d', sequence_no) AS new_order_number
FROM shop_orders
