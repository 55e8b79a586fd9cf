WITH {{changes}},
last_words AS (
    FROM messages WHERE kind IN ('change', 'delete') AND hub_name IS NOT NULL
    QUALIFY log_place = max(log_place) OVER (PARTITION BY source_table, business_key)
)
SELECT source_table, business_key, w.hub_key, w.change_time AS deleted_at,
    count(v.load_date) AS versions_kept, max(v.load_date) AS last_load_date
FROM last_words w LEFT JOIN versions v USING (source_table, business_key)
WHERE w.kind = 'delete' GROUP BY ALL
