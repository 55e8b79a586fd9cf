WITH {{changes}},
{{links}},
{{delivery_mart}}
FROM delivery_mart
