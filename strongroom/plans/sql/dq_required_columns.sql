WITH {{changes}}
SELECT m.source_table, c.column_name, count(*) AS checked,
    count(*) FILTER (sent IS NULL AND NOT c.is_key) AS missing,
    count(sent) FILTER (CASE c.type
        WHEN '' THEN text IS NULL WHEN 'int' THEN "int" IS NULL WHEN 'flag' THEN flag IS NULL
        WHEN 'ts' THEN ts IS NULL ELSE amount IS NULL END) AS unreadable,
    missing + unreadable = 0 AS passed
FROM messages m JOIN source_columns c USING (source_table)
LEFT JOIN fields ON fields.arrival = m.arrival AND fields.column_name = c.column_name
WHERE m.kind = 'change' AND c.is_required
GROUP BY m.source_table, c.column_name
