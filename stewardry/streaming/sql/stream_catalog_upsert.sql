-- uses: csv_objects
WITH known AS (
    SELECT bucket_name, asset_name AS object_key, max(asset_id) AS asset_id, arg_max(qualified_name, asset_id) AS name
    FROM catalog_assets
    WHERE type_name = 'S3Object' AND bucket_name IS NOT NULL
    GROUP BY ALL
)
SELECT bucket_name, object_key,
    CASE WHEN asset_id IS NULL THEN 'created' WHEN listing_id IS NULL THEN 'untouched' ELSE 'updated' END AS action,
    asset_id, coalesce(name, path) AS qualified_name, listing_id, size_bytes, last_modified, trim(etag, '"') AS etag
FROM known FULL JOIN csv_objects USING (bucket_name, object_key)
