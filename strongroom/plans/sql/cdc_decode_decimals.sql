WITH {{changes}}
SELECT source_table, column_name, count(amount) AS readable_count,
    count(*) - count(amount) AS unreadable_count, count(*) FILTER (amount < 0) AS negative_count,
    sum(amount)::DECIMAL(38, 8) AS value_sum, min(amount)::DECIMAL(38, 8) AS value_min,
    max(amount)::DECIMAL(38, 8) AS value_max
FROM fields WHERE kind = 'change' AND scale IS NOT NULL AND sent IS NOT NULL
GROUP BY ALL
