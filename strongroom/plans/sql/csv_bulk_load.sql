WITH csv_defaults(column_name, fallback) AS (SELECT NULL::VARCHAR, NULL::VARCHAR),
{{csv_verdicts}}
SELECT file_name, split_part(file_name, '/', 1) AS source_table,
    count(*) FILTER (record_no != 0) AS records, count(reason) AS bad_records,
    bad_records = 0 AS loaded, IF(loaded, records, 0) AS loaded_rows
FROM csv_records LEFT JOIN csv_verdicts USING (file_name, record_no)
GROUP BY file_name
