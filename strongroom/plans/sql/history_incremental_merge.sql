WITH {{changes}},
merged AS (
    SELECT *, broker_ts < '2025-01-01' AS was_stored
    FROM changes WHERE source_table = 'orders' AND NOT is_bare
    QUALIFY row_number()
        OVER (PARTITION BY key, change_time ORDER BY was_stored DESC, log_place) = 1
),
ended AS (
    SELECT *, lead(change_time) OVER (PARTITION BY key ORDER BY change_time) AS load_end_date,
        lead(change_time) OVER (PARTITION BY key, was_stored ORDER BY change_time) AS old_end
    FROM merged
)
SELECT hub_key AS hub_order_key, change_time AS load_date, load_end_date,
    f['status'].text AS status, f['payment_status'].text AS payment_status,
    CASE WHEN NOT was_stored THEN 'inserted'
        WHEN old_end IS NULL AND load_end_date IS NOT NULL THEN 'closed'
        WHEN old_end != load_end_date THEN 'shortened' ELSE 'kept' END AS merge_action
FROM ended
