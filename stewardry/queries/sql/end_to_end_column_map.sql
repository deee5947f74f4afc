-- uses: file_column_mapping, active_columns
WITH loaded AS (
    SELECT bucket_name, object_key, file_column, arg_max(table_column, place) AS target
    FROM file_column_mapping JOIN active_columns USING (column_id)
    WHERE side = 'warehouse'
    GROUP BY ALL
)
SELECT bucket_name, object_key, column_id AS source_column_id, table_column AS source_column, file_column,
    coalesce(target, '❌ No mapping') AS warehouse_column, target IS NOT NULL AS mapped
FROM file_column_mapping
JOIN (SELECT DISTINCT bucket_name, object_key FROM loaded) USING (bucket_name, object_key)
LEFT JOIN loaded USING (bucket_name, object_key, file_column)
WHERE side = 'source'
