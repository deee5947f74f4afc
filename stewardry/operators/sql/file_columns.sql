-- uses: readable_files
SELECT bucket_name, object_key, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS column_name
FROM readable_files
