-- uses: end_to_end_column_map, lineage_table_match
SELECT source_column_id, source_qn || '/' || source_column AS input_qn,
    warehouse_qn || '/' || warehouse_column AS output_qn,
    source_column || ' → ' || warehouse_column AS process_name,
    format('ETL: {0} → {0}', table_name) AS parent_name,
    format(
        'Direct column lineage: {0}.{1} → {0}.{2} (via S3 {3})', table_name, source_column, warehouse_column, object_key
    ) AS description,
    format('-- Column mapping: {} -> {} via S3 column {}', source_column, warehouse_column, file_column) AS sql_text
FROM end_to_end_column_map JOIN lineage_table_match USING (bucket_name, object_key)
WHERE mapped
QUALIFY row_number() OVER (PARTITION BY source_column_id ORDER BY bucket_name DESC, object_key DESC) = 1
