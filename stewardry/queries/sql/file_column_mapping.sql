-- uses: lineage_table_match, active_columns, file_columns
SELECT sides.bucket_name, sides.object_key, column_id, side, active_columns.column_name AS table_column,
    arg_max(fields.column_name, column_no) AS file_column, max(column_no) AS column_no
FROM (
    SELECT *, unnest(['source', 'warehouse']) AS side, unnest([source_qn, warehouse_qn]) AS table_qn
    FROM lineage_table_match
    WHERE outcome = 'matched'
) AS sides
JOIN active_columns USING (table_qn)
JOIN file_columns AS fields ON fields.bucket_name = sides.bucket_name AND fields.object_key = sides.object_key
    AND lower(fields.column_name) = column_key
GROUP BY ALL
