WITH {{changes}}
SELECT topic, partition_id, log_offset, column_name, source_table, change_time,
    IF(type = 'int', "int", amount)::DECIMAL(15, 2) AS bad_value
FROM fields JOIN messages USING (arrival, source_table, kind, change_time)
WHERE kind = 'change' AND place IS NOT NULL AND source_table != 'products' AND CASE
    WHEN column_name IN ('unit_price', 'total_price') THEN bad_value < 0
    WHEN column_name IN ('quantity', 'weight_grams', 'volume_cubic_cm', 'package_count',
        'max_capacity_cubic_meters', 'max_capacity_packages') THEN bad_value <= 0 END
