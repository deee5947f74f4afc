-- uses: lineage_paths
WITH rated AS (
    SELECT asset_id, qualified_name,
        coalesce(CASE WHEN pii_metadata.has_pii = 'Yes' THEN
            list_position(['Low', 'Medium', 'High', 'Restricted'], pii_metadata.sensitivity_level)
        END, 1) AS height,
        ['Low', 'Medium', 'High', 'Restricted'][height] AS level
    FROM catalog_assets
    WHERE status = 'ACTIVE'
), offers AS (
    SELECT target, rated.* FROM lineage_paths JOIN rated ON qualified_name = origin WHERE type_name = 'Process'
)
SELECT own.asset_id, own.level AS own_level, coalesce(offers.level, own.level) AS effective_level,
    offers.asset_id IS NOT NULL AS raised, offers.asset_id AS origin_asset_id
FROM rated AS own LEFT JOIN offers ON target = own.qualified_name AND offers.height > own.height
QUALIFY row_number() OVER (PARTITION BY own.asset_id ORDER BY offers.height DESC, offers.asset_id) = 1
