-- uses: lineage_paths
WITH asset_paths AS (
    SELECT origin, target, hops FROM lineage_paths WHERE type_name = 'Process'
), via_objects AS (
    SELECT DISTINCT inward.origin, outward.target, true AS via
    FROM catalog_assets
    JOIN asset_paths AS inward ON inward.target = qualified_name
    JOIN asset_paths AS outward ON outward.origin = qualified_name
    WHERE type_name = 'S3Object'
)
SELECT boards.asset_id AS dashboard_id, sources.asset_id AS source_asset_id, hops, via IS NOT NULL AS via_object
FROM asset_paths
LEFT JOIN via_objects USING (origin, target)
JOIN catalog_assets AS sources ON sources.qualified_name = origin
JOIN catalog_assets AS boards ON boards.qualified_name = target
WHERE sources.status = 'ACTIVE' AND sources.type_name = 'Table' AND sources.connection_name = 'postgres-main'
    AND boards.status = 'ACTIVE' AND boards.type_name = 'Dashboard'
