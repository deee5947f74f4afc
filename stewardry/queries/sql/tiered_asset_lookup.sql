-- uses: csv_objects, recorded_schema_parse
WITH candidates AS (
    SELECT lower(asset_name) AS lowered, asset_id, asset_name,
        coalesce(nullif(user_description, ''), description, '') AS description,
        coalesce(len(owner_users) > 0 OR len(owner_groups) > 0, false) AS has_owners,
        coalesce(readme <> '', false) AS has_readme,
        asset_id IN (SELECT asset_id FROM recorded_schema_parse) AS has_columns
    FROM catalog_assets
    WHERE status = 'ACTIVE' AND type_name = 'S3Object'
)
SELECT bucket_name, object_key,
    CASE
        WHEN asset_name = object_key THEN 1
        WHEN contains(asset_name, object_key) THEN 2
        WHEN lowered = lowered_key THEN 3
        WHEN asset_id IS NOT NULL THEN 4
    END AS tier,
    candidates.* EXCLUDE (lowered)
FROM (SELECT *, lower(object_key) AS lowered_key FROM csv_objects)
LEFT JOIN candidates ON contains(asset_name, object_key) OR contains(lowered, lowered_key)
QUALIFY row_number() OVER (PARTITION BY bucket_name, object_key ORDER BY tier, asset_id) = 1
