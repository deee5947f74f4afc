-- The active table-level processes after a rebuild.
-- uses: table_lineage_processes
SELECT input_qns, output_qns
FROM lineage_processes
WHERE status = 'ACTIVE' AND type_name = 'Process' AND connection_qn <> 'default/postgres/1700000101'
UNION ALL
SELECT [input_qn], [output_qn] FROM table_lineage_processes
