WITH kept AS (
    FROM order_status_history
    QUALIFY history_id = min(history_id) OVER (PARTITION BY order_external_id, changed_at)
),
stays AS (
    SELECT new_status AS status, lead(new_status) OVER w AS next_status,
        epoch_us(lead(changed_at) OVER w) - epoch_us(changed_at) AS micros
    FROM kept WINDOW w AS (PARTITION BY order_external_id ORDER BY changed_at)
)
SELECT status, next_status, count(*) AS stays,
    sum(micros)::DOUBLE / 60000000 / count(*) AS avg_minutes, max(micros) / 60000000 AS max_minutes
FROM stays GROUP BY ALL
