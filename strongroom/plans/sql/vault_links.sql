WITH {{changes}},
{{links}}
SELECT link_name, left_hub_key, right_hub_key, md5(left_hub_key || '|' || right_hub_key) AS link_key
FROM links
