-- uses: lineage_table_match, file_columns, active_columns
WITH wanted AS (
    SELECT DISTINCT bucket_name, object_key, warehouse_qn, lower(column_name) AS file_column
    FROM lineage_table_match JOIN file_columns USING (bucket_name, object_key)
    WHERE warehouse_qn IS NOT NULL
), paired AS (
    SELECT bucket_name, object_key, file_column,
        first(column_key ORDER BY column_key <> file_column, place) AS table_column
    FROM wanted
    LEFT JOIN active_columns ON table_qn = warehouse_qn AND (
        contains(column_key, file_column) OR contains(file_column, column_key)
        OR translate(column_key, '_-', '') = translate(file_column, '_-', '')
    )
    GROUP BY ALL
)
SELECT *,
    CASE WHEN table_column IS NULL THEN 'file_only' WHEN table_column = file_column THEN 'exact' ELSE 'similar' END
        AS match_type
FROM paired
UNION ALL
SELECT bucket_name, object_key, NULL, column_key, 'table_only'
FROM (
    SELECT bucket_name, object_key, column_key FROM lineage_table_match JOIN active_columns ON table_qn = warehouse_qn
    EXCEPT
    SELECT bucket_name, object_key, table_column FROM paired
)
