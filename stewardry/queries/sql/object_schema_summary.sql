-- uses: object_discovery, schema_entries
SELECT bucket_name, object_key, entries IS NOT NULL AS readable,
    coalesce(len(entries), 0) AS column_count,
    coalesce(sample_rows, 0) AS sample_rows,
    CASE WHEN NOT readable THEN 'The header line is missing, empty, not UTF-8 or broken' END AS error_message,
    'Data for table ' || mapping_table
        || coalesce(e'\n\nSchema: ' || len(entries) || ' columns - ' || array_to_string(entries, '; '), '')
        AS description,
    CASE WHEN readable THEN 'Columns: ' || array_to_string(names, ', ') ELSE description END AS short_description
FROM object_discovery LEFT JOIN schema_entries USING (bucket_name, object_key)
