WITH {{cohort_orders}},
grid AS (SELECT *, unnest(generate_series(0, last_period))::INT AS period FROM cohorts)
SELECT cohort_month, period, grid.cohort_size, coalesce(active_customers, 0) AS active_customers,
    coalesce(retention_pct, 0)::DECIMAL(10, 2) AS retention_pct
FROM grid LEFT JOIN cells USING (cohort_month, period)
