-- uses: object_discovery, named_tables
SELECT bucket_name, object_key, lineage_table AS table_name, source_qn, warehouse_qn,
    CASE
        WHEN source_qn IS NULL AND warehouse_qn IS NULL THEN 'no_tables'
        WHEN source_qn IS NULL THEN 'no_source'
        WHEN warehouse_qn IS NULL THEN 'no_warehouse'
        ELSE 'matched'
    END AS outcome
FROM object_discovery LEFT JOIN named_tables ON named_tables.table_name = lineage_table
