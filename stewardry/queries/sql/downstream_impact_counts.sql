-- uses: lineage_paths
WITH dependants AS (
    SELECT origin, hops, assets.type_name = 'Dashboard' AS is_dashboard
    FROM lineage_paths AS paths JOIN catalog_assets AS assets ON qualified_name = target
    WHERE paths.type_name = 'Process' AND status = 'ACTIVE' AND origin <> target
)
SELECT asset_id, count(hops) AS downstream_assets, count(*) FILTER (is_dashboard) AS downstream_dashboards,
    coalesce(max(hops), 0) AS max_hops
FROM catalog_assets LEFT JOIN dependants ON origin = qualified_name
WHERE status = 'ACTIVE' AND type_name = 'Table'
GROUP BY ALL
