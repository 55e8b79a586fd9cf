WITH earlier_events AS (FROM change_events WHERE broker_ts < '2025-01-01'),
stale AS (
    WITH change_events AS (FROM earlier_events),
    {{changes}},
    {{links}},
    {{delivery_mart}}
    FROM delivery_mart
),
fresh AS (
    WITH {{changes}},
    {{links}},
    {{delivery_mart}}
    FROM delivery_mart
)
SELECT *, false AS refreshed
FROM stale WHERE shipment_date NOT BETWEEN '2024-12-26' AND '2025-01-02'
UNION ALL
SELECT *, true FROM fresh WHERE shipment_date BETWEEN '2024-12-26' AND '2025-01-02'
