-- uses: object_discovery, object_schema_summary
WITH known AS (
    SELECT *, asset_name AS object_key
    FROM catalog_assets
    WHERE type_name = 'S3Object'
    QUALIFY asset_id = max(asset_id) OVER (PARTITION BY bucket_name, asset_name)
)
SELECT bucket_name, object_key, CASE WHEN asset_id IS NULL THEN 'created' ELSE 'existing' END AS action, asset_id,
    coalesce(known.qualified_name, found.qualified_name) AS qualified_name,
    CASE WHEN asset_id IS NULL THEN summary.description ELSE known.description END AS description,
    size_bytes, last_modified, etag
FROM object_discovery AS found
JOIN object_schema_summary AS summary USING (bucket_name, object_key)
LEFT JOIN known USING (bucket_name, object_key)
