WITH steps AS (
    SELECT order_external_id, changed_at, old_status, new_status, min(history_id) AS history_id
    FROM order_status_history GROUP BY ALL
),
chain AS (
    SELECT *, lag(new_status) OVER w AS reached, lead(history_id) OVER w IS NULL AS is_last
    FROM steps WINDOW w AS (PARTITION BY order_external_id ORDER BY changed_at, history_id)
)
SELECT history_id, IF(reached IS NULL, 'bad_start', 'broken_chain') AS problem, order_external_id,
    reached AS expected, old_status AS found
FROM chain WHERE old_status IS DISTINCT FROM reached
UNION ALL
SELECT history_id, 'stale_end', order_external_id, status, new_status
FROM chain JOIN shop_orders USING (order_external_id) WHERE is_last AND status != new_status
