WITH {{changes}},
{{legacy_intervals}}
FROM legacy_intervals
