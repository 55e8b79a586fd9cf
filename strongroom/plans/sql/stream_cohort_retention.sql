WITH {{cohort_orders}}
SELECT cohort_month, period, cohort_size, active_customers, retention_pct
FROM cells WHERE year(cohort_month) = 2024 AND month(cohort_month) + period <= 12
