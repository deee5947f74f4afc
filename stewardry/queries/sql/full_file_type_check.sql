-- uses: column_types
SELECT bucket_name, object_key, column_no, column_name, sampled.type AS sample_type, whole.type AS full_type,
    whole.row_count, whole.missing_count
FROM column_types AS sampled JOIN column_types AS whole USING (bucket_name, object_key, column_no, column_name)
WHERE sampled.scope = 'sample' AND whole.scope = 'full' AND sampled.type <> whole.type
