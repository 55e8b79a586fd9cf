WITH {{changes}}
SELECT hub_key AS hub_order_key, load_date, load_end_date, 'dmp-service' AS record_source,
    f['order_number'].text AS order_number,
    f['order_date'].ts AS order_date,
    f['status'].text AS status,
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
FROM versions WHERE source_table = 'orders'
