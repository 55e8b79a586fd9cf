WITH {{changes}}
SELECT hub_key AS hub_pickup_point_key, load_date, load_end_date, 'dmp-service' AS record_source,
    f['pickup_point_name'].text AS pickup_point_name,
    f['pickup_point_type'].text AS pickup_point_type,
    f['country'].text AS country,
    f['region'].text AS region,
    f['city'].text AS city,
    f['street_address'].text AS street_address,
    f['postal_code'].text AS postal_code,
    f['is_active'].flag AS is_active,
    f['max_capacity_packages'].int AS max_capacity_packages,
    f['operating_hours'].text AS operating_hours,
    f['contact_phone'].text AS contact_phone,
    f['partner_name'].text AS partner_name,
    f['effective_from'].ts AS effective_from,
    f['effective_to'].ts AS effective_to,
    f['is_current'].flag AS is_current,
    f['created_at'].ts AS created_at,
    f['updated_at'].ts AS updated_at,
    f['created_by'].text AS created_by,
    f['updated_by'].text AS updated_by
FROM versions WHERE source_table = 'pickup_points'
