WITH {{cohort_orders}}
SELECT user_external_id, cohort_month, min(order_date) AS first_order_date,
    first(order_external_id ORDER BY order_date, order_external_id) AS first_order_id,
    max(order_date) AS last_order_date, count(*) AS order_count,
    count(DISTINCT period)::INT AS active_months, max(period) AS last_period,
    sum(total_amount) AS revenue
FROM cohort_orders GROUP BY ALL
