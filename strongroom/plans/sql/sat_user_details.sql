WITH {{changes}}
SELECT hub_key AS hub_user_key, load_date, load_end_date, 'dmp-service' AS record_source,
    f['email'].text AS email,
    f['first_name'].text AS first_name,
    f['last_name'].text AS last_name,
    f['phone'].text AS phone,
    f['date_of_birth'].date AS date_of_birth,
    f['registration_date'].ts AS registration_date,
    f['status'].text AS status,
    f['effective_from'].ts AS effective_from,
    f['effective_to'].ts AS effective_to,
    f['is_current'].flag AS is_current,
    f['created_at'].ts AS created_at,
    f['updated_at'].ts AS updated_at,
    f['created_by'].text AS created_by,
    f['updated_by'].text AS updated_by
FROM versions WHERE source_table = 'users'
