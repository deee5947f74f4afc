-- uses: table_classification_metadata
SELECT asset_id, qualified_name, pii_metadata.sensitivity_level AS stored_level, sensitivity_level AS rule_level,
    coalesce(array_to_string([
        found FOR found IN string_split(pii_types, ', ')
        IF found NOT IN [trim(piece, e' \t\r\n') FOR piece IN string_split(lower(concat(pii_metadata.pii_types)), ',')]
    ], ', '), '') AS unlisted_types
FROM catalog_assets JOIN table_classification_metadata USING (asset_id)
WHERE pii_metadata IS NOT NULL AND has_pii = 'Yes' AND (
    unlisted_types <> ''
    OR list_position(['Medium', 'High', 'Restricted'], rule_level)
        > coalesce(list_position(['Medium', 'High', 'Restricted'], stored_level), 0)
)
