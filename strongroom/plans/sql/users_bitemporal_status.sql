WITH {{changes}}
SELECT business_key AS user_external_id,
    arg_max_null(f['status'].text, load_date) FILTER (load_date <= '2024-12-20')
        AS status_known_then,
    arg_max_null(f['status'].text, load_date) AS status_known_now,
    status_known_then IS DISTINCT FROM status_known_now AS restated
FROM versions
WHERE source_table = 'users' AND f['effective_from'].ts <= '2024-12-20'
    AND coalesce(f['effective_to'].ts > '2024-12-20', true)
GROUP BY business_key
