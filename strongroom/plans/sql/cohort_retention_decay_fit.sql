WITH {{cohort_orders}},
fits AS (
    SELECT cohort_month, cohort_size, count(*)::INT AS points,
        regr_intercept(ln(active_customers / cohort_size), period) AS a,
        regr_slope(ln(active_customers / cohort_size), period) AS b
    FROM cells WHERE period > 0 AND period < last_period GROUP BY ALL
)
SELECT cohort_month, cohort_size, points, exp(a) AS amplitude, exp(b) AS monthly_factor,
    exp(a + 12 * b) AS period_12_share
FROM fits WHERE points >= 3
