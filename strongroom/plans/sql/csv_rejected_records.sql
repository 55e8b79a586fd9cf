WITH csv_defaults(column_name, fallback) AS (SELECT NULL::VARCHAR, NULL::VARCHAR),
{{csv_verdicts}}
SELECT file_name, record_no, reason, column_name, record_text
FROM csv_verdicts WHERE reason IS NOT NULL
