-- uses: named_tables, schema_column_diff
SELECT table_name,
    CASE WHEN source_qn IS NULL THEN 'Table not found' END AS source_error,
    CASE WHEN warehouse_qn IS NULL THEN 'Table not found' END AS warehouse_error,
    CASE WHEN complete THEN count(*) FILTER (presence = 'both') END AS matching_count,
    CASE WHEN complete THEN count(*) FILTER (presence = 'source_only') END AS source_only_count,
    CASE WHEN complete THEN count(*) FILTER (presence = 'warehouse_only') END AS warehouse_only_count,
    100 * matching_count / nullif(greatest(count(source_column), count(warehouse_column)), 0) AS match_percentage
FROM (SELECT *, source_qn IS NOT NULL AND warehouse_qn IS NOT NULL AS complete FROM named_tables)
LEFT JOIN schema_column_diff USING (table_name)
GROUP BY table_name, source_qn, warehouse_qn, complete
