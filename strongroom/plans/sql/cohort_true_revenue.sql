WITH {{cohort_orders}}
SELECT cohort_month, period, cohort_size, order_count, revenue,
    sum(revenue) OVER (PARTITION BY cohort_month ORDER BY period) AS cumulative_revenue,
    (sign(cumulative_revenue) * 0.01
        * (((200 * abs(cumulative_revenue))::HUGEINT + cohort_size) // (2 * cohort_size))
    )::DECIMAL(20, 2) AS cumulative_per_customer
FROM cells WHERE year(cohort_month) = 2024 AND month(cohort_month) + period <= 12
