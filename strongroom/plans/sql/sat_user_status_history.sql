WITH {{changes}},
{{logged_events}}
SELECT hub_key AS hub_user_key, event_time AS changed_at, change_time AS load_date,
    'dmp-service' AS record_source,
    f['old_status'].text AS old_status,
    f['new_status'].text AS new_status,
    f['change_reason'].text AS change_reason,
    f['session_id'].text AS session_id,
    f['ip_address'].text AS ip_address,
    f['user_agent'].text AS user_agent
FROM logged_events WHERE source_table = 'user_status_history'
