WITH earlier_orders AS (FROM shop_orders WHERE created_at < '2024-07-01'),
readings AS (
    (WITH shop_orders AS (FROM earlier_orders) SELECT 1 AS reading, * FROM ({{cohort_report}}))
    UNION ALL
    SELECT 2, * FROM ({{cohort_report}})
)
SELECT reading, cohort_month, cohort_size, period_0_pct, period_1_pct, period_2_pct, period_3_pct,
    period_4_pct, period_5_pct, total_cohort_revenue, avg_revenue_per_customer
FROM readings
