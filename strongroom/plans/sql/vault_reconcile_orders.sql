WITH {{changes}},
vault_side AS (
    SELECT business_key AS order_external_id, load_date, f
    FROM versions WHERE source_table = 'orders' AND load_date < '2025-01-15'
    QUALIFY load_date = max(load_date) OVER (PARTITION BY business_key)
),
compared AS (
    SELECT *, concat_ws(',',
        IF(f['user_external_id'].text = user_external_id, NULL, 'user_external_id'),
        IF(f['order_date'].ts = order_date, NULL, 'order_date'),
        IF(f['status'].text = status, NULL, 'status'),
        IF(f['total_amount'].money = total_amount, NULL, 'total_amount'),
        IF(f['payment_status'].text = payment_status, NULL, 'payment_status')) AS differing,
        order_external_id IN (
            SELECT business_key FROM messages
            WHERE source_table = 'orders' AND kind = 'delete' AND change_time < '2025-01-15'
        ) AS was_deleted
    FROM vault_side FULL JOIN shop_orders USING (order_external_id)
)
SELECT order_external_id,
    CASE WHEN load_date IS NULL THEN IF(updated_at >= '2024-12-01', 'missing_in_vault', NULL)
        WHEN updated_at IS NULL THEN IF(was_deleted, 'deleted_in_source', 'missing_in_source')
        WHEN differing != '' THEN 'different' END AS finding,
    IF(finding = 'different', differing, NULL) AS differing_columns, load_date AS vault_load_date
FROM compared WHERE finding IS NOT NULL
