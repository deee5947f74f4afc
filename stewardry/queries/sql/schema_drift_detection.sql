-- uses: catalog_sync, readable_files, recorded_schema_parse, csv_schema_inference
WITH recorded AS (
    SELECT bucket_name, object_key, lower(column_name) AS column_key, arg_max(column_type, entry_no) AS recorded_type
    FROM catalog_sync JOIN recorded_schema_parse USING (asset_id) JOIN readable_files USING (bucket_name, object_key)
    GROUP BY ALL
), inferred AS (
    SELECT bucket_name, object_key, lower(trim(column_name, e' \t\r\n')) AS column_key,
        arg_max(inferred_type, column_no) AS current_type
    FROM csv_schema_inference SEMI JOIN recorded USING (bucket_name, object_key)
    GROUP BY ALL
)
SELECT bucket_name, object_key, column_key,
    CASE WHEN recorded_type IS NULL THEN 'added' WHEN current_type IS NULL THEN 'removed' ELSE 'retyped' END
        AS change_kind,
    recorded_type, current_type
FROM recorded FULL JOIN inferred USING (bucket_name, object_key, column_key)
WHERE change_kind <> 'retyped' OR recorded_type NOT IN (current_type, 'unknown')
