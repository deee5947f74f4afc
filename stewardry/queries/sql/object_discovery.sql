-- uses: csv_objects
SELECT bucket_name, object_key, size_bytes, last_modified, trim(etag, '"') AS etag,
    coalesce(storage_class, 'STANDARD') AS storage_class,
    coalesce(content_type, 'text/csv') AS content_type,
    'arn:aws:s3:::' || bucket_name || '-main/' || object_key AS arn,
    path AS qualified_name,
    string_split(path, '/')[-1] AS file_name,
    upper(left(object_key, -4)) AS mapping_table,
    upper(split_part(object_key, '.', 1)) AS lineage_table
FROM csv_objects
