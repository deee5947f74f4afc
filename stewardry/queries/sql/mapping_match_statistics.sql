-- uses: lineage_table_match, readable_files, active_columns, fuzzy_column_mapping
WITH counted AS (
    SELECT bucket_name, object_key, coalesce(len(header), 0) AS file_columns, coalesce(width, 0) AS table_columns,
        count(*) FILTER (match_type = 'exact') AS exact_count,
        count(*) FILTER (match_type = 'similar') AS similar_count,
        count(*) FILTER (match_type = 'file_only') AS file_only_count,
        count(*) FILTER (match_type = 'table_only') AS table_only_count
    FROM lineage_table_match
    LEFT JOIN readable_files USING (bucket_name, object_key)
    LEFT JOIN fuzzy_column_mapping USING (bucket_name, object_key)
    LEFT JOIN (SELECT table_qn, count(*) AS width FROM active_columns GROUP BY ALL) ON table_qn = warehouse_qn
    WHERE warehouse_qn IS NOT NULL
    GROUP BY ALL
)
SELECT *, 100 * exact_count / nullif(greatest(file_columns, table_columns), 0) AS match_percentage FROM counted
