logged_events AS (
    SELECT *, IF(source_table = 'shipment_movements', f['movement_datetime'].ts, f['changed_at'].ts)
        AS event_time
    FROM changes
    WHERE event_time IS NOT NULL
        AND (source_table = 'shipment_movements' OR f['new_status'].text IS NOT NULL)
    QUALIFY log_place = min(log_place) OVER (PARTITION BY source_table, key, event_time)
)
