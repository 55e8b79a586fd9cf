WITH {{changes}}
SELECT hub_key AS hub_address_key, load_date, load_end_date, 'dmp-service' AS record_source,
    f['address_type'].text AS address_type,
    f['country'].text AS country,
    f['region'].text AS region,
    f['city'].text AS city,
    f['street_address'].text AS street_address,
    f['postal_code'].text AS postal_code,
    f['apartment'].text AS apartment,
    f['is_default'].flag AS is_default,
    f['effective_from'].ts AS effective_from,
    f['effective_to'].ts AS effective_to,
    f['is_current'].flag AS is_current,
    f['created_at'].ts AS created_at,
    f['updated_at'].ts AS updated_at,
    f['created_by'].text AS created_by,
    f['updated_by'].text AS updated_by
FROM versions WHERE source_table = 'user_addresses'
