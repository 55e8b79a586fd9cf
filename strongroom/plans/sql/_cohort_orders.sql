cohort_orders AS (
    SELECT *,
        date_trunc('month', min(order_date) OVER (PARTITION BY user_external_id))::DATE
            AS cohort_month,
        date_diff('month', cohort_month, date_trunc('month', order_date))::INT AS period
    FROM shop_orders
),
cohorts AS (
    SELECT cohort_month, count(DISTINCT user_external_id) AS cohort_size,
        date_diff('month', cohort_month,
            (SELECT date_trunc('month', max(order_date)) FROM shop_orders))
            AS last_period
    FROM cohort_orders GROUP BY cohort_month
),
cells AS (
    SELECT cohort_month, period, cohort_size, last_period, count(*) AS order_count,
        sum(total_amount) AS revenue, count(DISTINCT user_external_id) AS active_customers,
        ((20000 * active_customers + cohort_size) // (2 * cohort_size) * 0.01)::DECIMAL(10, 2)
            AS retention_pct
    FROM cohort_orders JOIN cohorts USING (cohort_month)
    GROUP BY cohort_month, period, cohort_size, last_period
)
