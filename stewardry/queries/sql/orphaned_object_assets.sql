WITH objects AS (
    SELECT *, max(asset_id) OVER (PARTITION BY bucket_name, asset_name) AS newest_id
    FROM catalog_assets
    WHERE type_name = 'S3Object'
), listed AS (
    SELECT DISTINCT bucket_name, object_key AS asset_name, true AS is_listed FROM object_listings
)
SELECT asset_id, bucket_name, asset_name, CASE WHEN is_listed THEN 'superseded' ELSE 'not_listed' END AS reason,
    CASE WHEN is_listed THEN newest_id END AS superseded_by
FROM objects LEFT JOIN listed USING (bucket_name, asset_name)
WHERE status = 'ACTIVE' AND (is_listed IS NULL OR newest_id > asset_id)
