financial_versions AS (
    SELECT *, (f['subtotal'].money, f['tax_amount'].money, f['shipping_cost'].money,
        f['discount_amount'].money, f['total_amount'].money, f['currency'].text,
        f['effective_from'].ts, f['effective_to'].ts, f['is_current'].flag) AS state
    FROM versions WHERE source_table = 'orders'
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY key ORDER BY load_date)
)
