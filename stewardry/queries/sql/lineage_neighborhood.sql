-- uses: lineage_paths
WITH near AS (
    SELECT * FROM lineage_paths WHERE type_name = 'Process' AND hops <= 3 AND origin <> target
)
SELECT asset_id, direction, related_qn, hops
FROM catalog_assets
JOIN (
    SELECT origin AS qualified_name, 'downstream' AS direction, target AS related_qn, hops FROM near
    UNION ALL
    SELECT target, 'upstream', origin, hops FROM near
) USING (qualified_name)
WHERE status = 'ACTIVE' AND type_name = 'S3Object'
