replayed AS (
    SELECT source_table, business_key, op, unnest(range(least(deliveries, 2))) + 2 * arrival
        AS step,
        IF(op = 'u', change_time, coalesce(nested_time, broker_ts)) AS load_date
    FROM changes WHERE hub_name IS NOT NULL AND NOT is_bare
),
added AS (
    FROM replayed QUALIFY step = min(step) OVER (PARTITION BY source_table, business_key, load_date)
),
legacy_intervals AS (
    SELECT a.source_table, a.business_key, a.load_date, u.load_date AS load_end_date, a.op
    FROM added a ASOF LEFT JOIN (FROM replayed WHERE op = 'u') u
        ON u.source_table = a.source_table AND u.business_key = a.business_key AND a.step < u.step
)
