WITH {{changes}}
SELECT o.business_key AS order_external_id, o.load_date, o.f['order_date'].ts AS order_date,
    o.f['status'].text AS status, o.f['total_amount'].money AS total_amount,
    o.f['user_external_id'].text AS user_external_id, u.f['email'].text AS user_email,
    u.f['status'].text AS user_status,
    o.f['delivery_address_external_id'].text AS delivery_address_external_id,
    a.f['country'].text AS country, a.f['city'].text AS city
FROM (FROM current_versions WHERE source_table = 'orders') o
LEFT JOIN (FROM current_versions WHERE source_table = 'users') u
    ON u.business_key = o.f['user_external_id'].text
LEFT JOIN (FROM current_versions WHERE source_table = 'user_addresses') a
    ON a.business_key = o.f['delivery_address_external_id'].text
