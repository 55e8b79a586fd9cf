WITH csv_defaults(column_name, fallback) AS (SELECT NULL::VARCHAR, NULL::VARCHAR),
{{csv_verdicts}}
SELECT *, 'existing' AS origin FROM shop_users
UNION ALL
SELECT
    f['user_external_id'] AS user_external_id,
    f['email'] AS email,
    f['first_name'] AS first_name,
    f['last_name'] AS last_name,
    f['phone'] AS phone,
    f['date_of_birth']::DATE AS date_of_birth,
    f['registration_date']::TIMESTAMP AS registration_date,
    f['status'] AS status,
    f['effective_from']::TIMESTAMP AS effective_from,
    f['effective_to']::TIMESTAMP AS effective_to,
    f['is_current']::BOOLEAN AS is_current,
    f['created_at']::TIMESTAMP AS created_at,
    f['updated_at']::TIMESTAMP AS updated_at,
    f['created_by'] AS created_by,
    f['updated_by'] AS updated_by,
    'inserted'
FROM csv_verdicts
WHERE source_table = 'users' AND reason IS NULL
    AND f['user_external_id'] NOT IN (SELECT user_external_id FROM shop_users)
