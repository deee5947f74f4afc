-- uses: table_lineage_processes, column_lineage_processes
SELECT 'kept' AS origin, process_id, type_name, process_name, connection_qn,
    coalesce(array_to_string(input_qns, '|'), '') AS input_list,
    coalesce(array_to_string(output_qns, '|'), '') AS output_list
FROM lineage_processes
WHERE status = 'ACTIVE' AND connection_qn <> 'default/postgres/1700000101'
UNION ALL
SELECT 'new', NULL, 'Process', process_name, connection_qn, input_qn, output_qn FROM table_lineage_processes
UNION ALL
SELECT 'new', NULL, 'ColumnProcess', process_name, 'default/postgres/1700000101', input_qn, output_qn
FROM column_lineage_processes
