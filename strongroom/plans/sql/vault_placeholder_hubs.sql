WITH {{changes}},
{{placeholders}}
FROM placeholders
