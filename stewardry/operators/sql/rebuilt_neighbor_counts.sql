-- Each object's live and other neighbors, after the catalog is synced and the lineage rebuilt.
-- uses: rebuilt_asset_processes, catalog_sync
WITH edges AS (
    SELECT DISTINCT input, output
    FROM rebuilt_asset_processes, unnest(input_qns) AS inputs(input), unnest(output_qns) AS outputs(output)
    WHERE input <> output
), live AS (
    SELECT qualified_name AS live_name FROM catalog_assets WHERE status = 'ACTIVE'
    UNION
    SELECT qualified_name FROM catalog_sync WHERE action = 'created'
)
SELECT bucket_name, object_key, count(live_name) AS live_count, count(*) - count(live_name) AS other_count
FROM catalog_sync
JOIN (SELECT input, output FROM edges UNION ALL SELECT output, input FROM edges) ON input = qualified_name
LEFT JOIN live ON live_name = output
GROUP BY ALL
