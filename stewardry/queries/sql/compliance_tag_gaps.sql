-- uses: pii_rules, tag_rules, tag_normalization
WITH marked AS (
    SELECT *, list_intersect(
        [lower(trim(piece, e' \t\r\n')) FOR piece IN string_split(pii_metadata.pii_types, ',')], known_types
    ) AS types
    FROM catalog_assets, (SELECT list(pii_type) AS known_types FROM pii_rules)
    WHERE status = 'ACTIVE' AND pii_metadata.has_pii = 'Yes'
), required AS (
    SELECT asset_id, qualified_name, unnest([catalog_tag, CASE WHEN rule_no <= 3 THEN 'PII' END]) AS tag_name
    FROM marked
    JOIN tag_rules ON list_has_any(types, any_of) AND len(types) >= least_types
        OR tag_id = 'customer_data' AND contains(lower(pii_metadata.sensitive_columns), 'customer')
)
SELECT DISTINCT asset_id, tag_name AS missing_tag, qualified_name
FROM required ANTI JOIN tag_normalization USING (asset_id, tag_name)
WHERE tag_name IS NOT NULL
