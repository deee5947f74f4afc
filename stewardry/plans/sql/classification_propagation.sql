-- uses: sensitive_neighbors
SELECT asset_id, origins.qualified_name AS origin_qn, direction, pii_types, sensitivity_level, confidentiality,
    integrity, availability,
    count(DISTINCT (origins.bucket_name, object_key)) OVER target AS origin_count,
    arg_max(sensitivity_level, list_position(['Medium', 'High', 'Restricted'], sensitivity_level)) OVER target
        AS max_sensitivity
FROM sensitive_neighbors AS origins JOIN catalog_assets AS assets ON assets.qualified_name = neighbor
WHERE status = 'ACTIVE'
WINDOW target AS (PARTITION BY asset_id)
QUALIFY row_number() OVER (target ORDER BY origins.bucket_name DESC, object_key DESC, direction) = 1
