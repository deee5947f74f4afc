-- uses: lineage_paths, active_columns
SELECT dropped.column_id AS dropped_column_id, affected.column_id AS affected_column_id,
    affected.table_qn AS affected_table_qn, hops
FROM lineage_paths
JOIN catalog_columns AS dropped ON origin = dropped.table_qn || '/' || dropped.column_name
JOIN active_columns AS affected ON target = affected.table_qn || '/' || affected.column_name
WHERE type_name = 'ColumnProcess' AND dropped.status = 'DELETED'
