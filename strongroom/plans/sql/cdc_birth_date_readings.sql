WITH {{changes}}
SELECT business_key AS user_external_id, born.sent AS raw_value, born.date AS date_of_birth,
    IF(born.int BETWEEN 1 AND 99999, DATE '2000-01-01' + born.int, born.ts::DATE)
        AS loader_date_of_birth,
    date_of_birth IS DISTINCT FROM loader_date_of_birth AS differs
FROM (SELECT *, f['date_of_birth'] AS born FROM current_versions WHERE source_table = 'users')
WHERE raw_value IS NOT NULL
