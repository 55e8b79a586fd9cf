WITH {{changes}},
{{financial_versions}}
SELECT monday::DATE AS snapshot_date, v.hub_key AS hub_order_key,
    max(v.load_date) AS details_load_date, max(m.load_date) AS financial_load_date
FROM versions v LEFT JOIN financial_versions m USING (arrival)
JOIN generate_series(DATE '2024-12-02', DATE '2025-01-27', INTERVAL 7 DAY) AS mondays(monday)
    ON v.load_date <= monday
WHERE v.source_table = 'orders' GROUP BY ALL
