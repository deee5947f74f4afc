-- uses: sensitive_neighbors
SELECT bucket_name, object_key, qualified_name,
    count(*) FILTER (direction = 'upstream') AS upstream_count,
    count(*) FILTER (direction = 'downstream') AS downstream_count,
    count(live_name) AS propagated_to,
    count(neighbor) - count(live_name) AS failed
FROM sensitive_neighbors
LEFT JOIN (SELECT DISTINCT qualified_name AS live_name FROM catalog_assets WHERE status = 'ACTIVE')
    ON live_name = neighbor
GROUP BY ALL
