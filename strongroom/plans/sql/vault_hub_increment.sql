WITH {{messages}},
{{exported_entities}}
SELECT source_table, hub_key, business_key, arg_min(op, log_place) AS first_op,
    min(change_time) AS first_change_time
FROM messages ANTI JOIN exported_entities USING (source_table, business_key)
WHERE kind = 'change' AND hub_name IS NOT NULL GROUP BY ALL
