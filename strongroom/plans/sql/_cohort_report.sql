WITH {{cohort_orders}},
monthly_sales AS (
    SELECT date_trunc('month', order_date)::DATE AS cohort_month, sum(total_amount) AS sales
    FROM shop_orders GROUP BY ALL
)
SELECT cohort_month, cohort_size,
    max(retention_pct) FILTER (period = 0) AS period_0_pct,
    max(retention_pct) FILTER (period = 1) AS period_1_pct,
    max(retention_pct) FILTER (period = 2) AS period_2_pct,
    max(retention_pct) FILTER (period = 3) AS period_3_pct,
    max(retention_pct) FILTER (period = 4) AS period_4_pct,
    max(retention_pct) FILTER (period = 5) AS period_5_pct,
    max(retention_pct) FILTER (period = 6) AS period_6_pct,
    max(retention_pct) FILTER (period = 7) AS period_7_pct,
    max(retention_pct) FILTER (period = 8) AS period_8_pct,
    max(retention_pct) FILTER (period = 9) AS period_9_pct,
    max(retention_pct) FILTER (period = 10) AS period_10_pct,
    max(retention_pct) FILTER (period = 11) AS period_11_pct,
    sales AS total_cohort_revenue,
    (sign(sales) * (((200 * abs(sales))::HUGEINT + cohort_size) // (2 * cohort_size)) * 0.01)
        ::DECIMAL(20, 2) AS avg_revenue_per_customer
FROM cells JOIN monthly_sales USING (cohort_month)
WHERE year(cohort_month) = 2024 AND month(cohort_month) + period <= 12
GROUP BY cohort_month, cohort_size, sales
