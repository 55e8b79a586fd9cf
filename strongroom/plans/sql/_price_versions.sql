price_versions AS (
    SELECT *, (f['price'].money, f['currency'].text, f['effective_from'].ts, f['effective_to'].ts,
        f['is_current'].flag) AS state
    FROM versions WHERE source_table = 'products'
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY key ORDER BY load_date)
)
