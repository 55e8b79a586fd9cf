WITH {{changes}},
{{financial_versions}}
SELECT hub_key AS hub_order_key, load_date,
    lead(load_date) OVER (PARTITION BY hub_key ORDER BY load_date) AS load_end_date,
    'dmp-service' AS record_source,
    f['subtotal'].money AS subtotal,
    f['tax_amount'].money AS tax_amount,
    f['shipping_cost'].money AS shipping_cost,
    f['discount_amount'].money AS discount_amount,
    f['total_amount'].money AS total_amount,
    f['currency'].text AS currency,
    f['effective_from'].ts AS effective_from,
    f['effective_to'].ts AS effective_to,
    f['is_current'].flag AS is_current
FROM financial_versions
