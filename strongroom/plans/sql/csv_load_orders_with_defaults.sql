WITH csv_defaults(column_name, fallback) AS (VALUES
    ('discount_amount', '0'), ('currency', 'USD'), ('is_current', 'true'),
    ('created_at', '2025-02-01 00:00:00'), ('updated_at', '2025-02-01 00:00:00')
),
{{csv_verdicts}}
SELECT file_name, record_no,
    f['order_external_id'] AS order_external_id,
    f['user_external_id'] AS user_external_id,
    f['order_number'] AS order_number,
    f['order_date']::TIMESTAMP AS order_date,
    f['status'] AS status,
    f['subtotal']::DECIMAL(15, 2) AS subtotal,
    f['tax_amount']::DECIMAL(15, 2) AS tax_amount,
    f['shipping_cost']::DECIMAL(15, 2) AS shipping_cost,
    f['discount_amount']::DECIMAL(15, 2) AS discount_amount,
    f['total_amount']::DECIMAL(15, 2) AS total_amount,
    f['currency'] AS currency,
    f['delivery_address_external_id'] AS delivery_address_external_id,
    f['delivery_type'] AS delivery_type,
    f['expected_delivery_date']::DATE AS expected_delivery_date,
    f['actual_delivery_date']::DATE AS actual_delivery_date,
    f['payment_method'] AS payment_method,
    f['payment_status'] AS payment_status,
    f['effective_from']::TIMESTAMP AS effective_from,
    f['effective_to']::TIMESTAMP AS effective_to,
    f['is_current']::BOOLEAN AS is_current,
    f['created_at']::TIMESTAMP AS created_at,
    f['updated_at']::TIMESTAMP AS updated_at,
    f['created_by'] AS created_by,
    f['updated_by'] AS updated_by
FROM csv_verdicts WHERE source_table = 'orders' AND reason IS NULL
