-- uses: inventoried_assets, pii_rules
WITH summary AS (
    SELECT count(*) AS total_assets_scanned,
        count(*) FILTER (has_pii) AS assets_with_pii,
        count(*) FILTER (level IN ('High', 'Restricted')) AS high_sensitivity_assets,
        count(*) FILTER (level = 'Medium') AS medium_sensitivity_assets,
        count(*) FILTER (level = 'Low') AS low_sensitivity_assets
    FROM inventoried_assets
), by_source AS (
    SELECT scanned_as, count(asset_id) AS total, count(*) FILTER (has_pii) AS with_pii
    FROM (VALUES ('postgres'), ('s3'), ('snowflake')) AS sources(scanned_as)
    LEFT JOIN inventoried_assets USING (scanned_as)
    GROUP BY ALL
)
SELECT 'summary' AS section, item, asset_count FROM summary UNPIVOT (asset_count FOR item IN (COLUMNS(*)))
UNION ALL
SELECT 'by_source', scanned_as || '_' || figure, asset_count
FROM by_source UNPIVOT (asset_count FOR figure IN (total, with_pii))
UNION ALL
SELECT 'by_pii_type', pii_type, count(listed)
FROM pii_rules
LEFT JOIN (SELECT unnest(types) AS listed FROM inventoried_assets WHERE has_pii) ON lower(listed) = pii_type
GROUP BY ALL
