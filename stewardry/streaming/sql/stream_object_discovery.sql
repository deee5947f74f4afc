SELECT DISTINCT listing_id, listed_at, bucket_name, object_key, size_bytes, last_modified, trim(etag, '"') AS etag,
    coalesce(storage_class, 'STANDARD') AS storage_class,
    coalesce(content_type, 'text/csv') AS content_type,
    'default/s3/s3-main/' || bucket_name || '/' || object_key AS qualified_name,
    upper(split_part(object_key, '.', 1)) AS lineage_table
FROM object_listings
WHERE ends_with(object_key, '.csv')
