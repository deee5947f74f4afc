WITH terms AS (
    SELECT lower(string_split(asset_qn, '/')[-1]) AS search_term, count(DISTINCT request_id) AS request_count
    FROM lookup_requests
    WHERE request_kind = 'search' AND search_term <> ''
    GROUP BY ALL
), objects AS (
    SELECT *, lower(asset_name) AS lowered FROM catalog_assets WHERE status = 'ACTIVE' AND type_name = 'S3Object'
)
SELECT search_term, request_count, count(asset_id) AS match_count, min(asset_id) AS first_asset_id,
    arg_min(asset_name, asset_id) AS first_asset_name
FROM terms LEFT JOIN objects ON contains(lowered, search_term)
GROUP BY ALL
