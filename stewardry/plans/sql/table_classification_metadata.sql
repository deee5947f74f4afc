-- uses: active_columns, name_types
WITH types AS (
    SELECT DISTINCT table_qn, type_no, pii_type, c, i, a FROM active_columns JOIN name_types USING (column_name)
)
SELECT asset_id, CASE WHEN count(pii_type) > 0 THEN 'Yes' ELSE 'No' END AS has_pii,
    coalesce(string_agg(pii_type, ', ' ORDER BY type_no), 'None') AS pii_types,
    ['Low', 'Medium', 'High', 'Restricted'][coalesce(max(c), 1)] AS sensitivity_level,
    sensitivity_level AS confidentiality,
    ['Low', 'Medium', 'High'][coalesce(max(i), 1)] AS integrity,
    ['Low', 'Medium', 'High'][coalesce(max(a), 1)] AS availability,
    CASE has_pii WHEN 'Yes' THEN '0.85' ELSE '0.7' END AS confidence
FROM catalog_assets LEFT JOIN types ON table_qn = qualified_name
WHERE status = 'ACTIVE' AND type_name = 'Table'
GROUP BY asset_id
