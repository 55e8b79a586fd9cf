WITH {{changes}}
SELECT topic, partition_id, log_offset, op, change_time, lsn, business_key AS order_external_id,
    f['user_external_id'].text AS user_external_id,
    f['order_number'].text AS order_number,
    f['order_date'].ts AS order_date,
    f['status'].text AS status,
    f['subtotal'].money AS subtotal,
    f['tax_amount'].money AS tax_amount,
    f['shipping_cost'].money AS shipping_cost,
    f['discount_amount'].money AS discount_amount,
    f['total_amount'].money AS total_amount,
    f['currency'].text AS currency,
    f['delivery_address_external_id'].text AS delivery_address_external_id,
    f['delivery_type'].text AS delivery_type,
    f['expected_delivery_date'].date AS expected_delivery_date,
    f['actual_delivery_date'].date AS actual_delivery_date,
    f['payment_method'].text AS payment_method,
    f['payment_status'].text AS payment_status,
    f['effective_from'].ts AS effective_from,
    f['effective_to'].ts AS effective_to,
    f['is_current'].flag AS is_current,
    f['created_at'].ts AS created_at,
    f['updated_at'].ts AS updated_at,
    f['created_by'].text AS created_by,
    f['updated_by'].text AS updated_by
FROM changes_and_deletes WHERE source_table = 'orders'
