-- uses: rule_classification, catalog_sync, lineage_edges
SELECT rule_classification.*, qualified_name, direction, neighbor
FROM rule_classification
JOIN catalog_sync USING (bucket_name, object_key)
LEFT JOIN (
    SELECT input AS name, 'downstream' AS direction, output AS neighbor FROM lineage_edges WHERE type_name = 'Process'
    UNION ALL
    SELECT output, 'upstream', input FROM lineage_edges WHERE type_name = 'Process'
) ON name = qualified_name AND name <> neighbor
WHERE has_pii
