-- uses: tag_rules
WITH kept AS (
    SELECT asset_id, place, coalesce(catalog_tag, tag_id) AS tag_name, rule_no <= 3 AS implies_pii
    FROM (SELECT asset_id, unnest(tag_names) AS tag_id, generate_subscripts(tag_names, 1) AS place FROM catalog_assets)
    LEFT JOIN tag_rules USING (tag_id)
    WHERE tag_name IN ('PII', 'GDPR', 'PDPA', 'Sensitive', 'Financial', 'Customer Data', 'Personal Information')
)
SELECT asset_id, row_number() OVER (PARTITION BY asset_id ORDER BY place)::INT AS tag_no, tag_name FROM kept
UNION ALL
SELECT asset_id, count(*)::INT + 1, 'PII' FROM kept GROUP BY asset_id
HAVING bool_or(implies_pii) AND NOT bool_or(tag_name = 'PII')
