WITH RECURSIVE contacts AS (
    SELECT user_external_id AS account, unnest([
        'mail ' || nullif(translate(trim(email, ' '),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''),
        'phone ' || nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '')]) AS contact
    FROM shop_users
),
connected(account, other) AS (
    SELECT user_external_id, user_external_id FROM shop_users
    UNION
    SELECT reached.account, contacts.account
    FROM (
        SELECT DISTINCT connected.account, contact
        FROM connected JOIN contacts ON contacts.account = other) reached
    JOIN contacts USING (contact)
)
SELECT account AS user_external_id,
    first(other ORDER BY registration_date, other) AS master_user_id, count(*) AS group_size
FROM connected JOIN shop_users ON shop_users.user_external_id = other
GROUP BY account
