WITH kept AS (FROM shop_orders WHERE status != 'cancelled'),
firsts AS (
    SELECT user_external_id, date_trunc('month', order_date)::DATE AS cohort_month, (
        SELECT CASE bool_or(s.actual_delivery_date > estimated_delivery_date)
            WHEN true THEN 'late' WHEN false THEN 'on_time' ELSE 'unknown' END
        FROM shipments s WHERE s.order_external_id = kept.order_external_id) AS first_delivery
    FROM kept
    QUALIFY row_number()
        OVER (PARTITION BY user_external_id ORDER BY order_date, order_external_id) = 1
),
sized AS (SELECT *, count(*) OVER (PARTITION BY cohort_month, first_delivery) AS group_size
    FROM firsts)
SELECT cohort_month, first_delivery, (month(order_date) - month(cohort_month))::INT AS period,
    group_size, count(DISTINCT user_external_id) AS active_customers,
    ((20000 * active_customers + group_size) // (2 * group_size) * 0.01)::DECIMAL(10, 2)
        AS retention_pct
FROM sized JOIN kept USING (user_external_id)
WHERE year(cohort_month) = 2024 AND year(order_date) = 2024
GROUP BY cohort_month, first_delivery, period, group_size
