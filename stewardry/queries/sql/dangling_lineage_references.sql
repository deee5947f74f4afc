WITH mentions AS (
    SELECT process_id, type_name, status, 'input' AS side, unnest(input_qns) AS referenced_qn FROM lineage_processes
    UNION
    SELECT process_id, type_name, status, 'output', unnest(output_qns) FROM lineage_processes
), bearers AS (
    SELECT 'Process' AS type_name, qualified_name AS referenced_qn, status = 'ACTIVE' AS is_live FROM catalog_assets
    UNION ALL
    SELECT 'ColumnProcess', table_qn || '/' || column_name, status = 'ACTIVE' FROM catalog_columns
)
SELECT process_id, side, referenced_qn, type_name,
    CASE WHEN count(is_live) > 0 THEN 'inactive' ELSE 'unknown' END AS reason
FROM mentions LEFT JOIN bearers USING (type_name, referenced_qn)
WHERE status = 'ACTIVE' AND type_name IN ('Process', 'ColumnProcess') AND referenced_qn IS NOT NULL
GROUP BY ALL
HAVING count(*) FILTER (is_live) = 0
