-- uses: column_types
SELECT bucket_name, object_key, column_no, column_name, type AS inferred_type,
    coalesce(array_to_string(samples, ', '), '') AS sample_values
FROM column_types
WHERE scope = 'sample'
