WITH {{changes}},
{{logged_events}}
SELECT hub_key AS hub_shipment_key, event_time AS changed_at, change_time AS load_date,
    'dmp-service' AS record_source,
    f['old_status'].text AS old_status,
    f['new_status'].text AS new_status,
    f['change_reason'].text AS change_reason,
    f['changed_by'].text AS changed_by,
    f['location_type'].text AS location_type,
    f['location_code'].text AS location_code,
    f['notes'].text AS notes,
    f['customer_notified'].flag AS customer_notified
FROM logged_events WHERE source_table = 'shipment_status_history'
