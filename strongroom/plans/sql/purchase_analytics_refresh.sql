WITH {{changes}},
{{purchase_mart}}
FROM purchase_mart
