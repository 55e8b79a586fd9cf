WITH {{changes}},
{{logged_events}},
exported AS (
    SELECT md5(order_external_id || '|order_service') AS hub_order_key, changed_at,
        TIMESTAMP '2025-01-15' AS load_date, 'dmp-service' AS record_source,
        old_status, new_status, change_reason, changed_by, session_id, ip_address, notes
    FROM order_status_history WHERE order_external_id != ''
    QUALIFY history_id = min(history_id) OVER (PARTITION BY order_external_id, changed_at)
)
FROM exported
UNION ALL
SELECT hub_key, event_time, change_time, 'dmp-service',
    f['old_status'].text AS old_status,
    f['new_status'].text AS new_status,
    f['change_reason'].text AS change_reason,
    f['changed_by'].text AS changed_by,
    f['session_id'].text AS session_id,
    f['ip_address'].text AS ip_address,
    f['notes'].text AS notes
FROM logged_events ANTI JOIN exported ON hub_order_key = hub_key AND changed_at = event_time
WHERE source_table = 'order_status_history'
