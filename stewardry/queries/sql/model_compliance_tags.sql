-- uses: model_classification, csv_objects, model_findings
WITH tagged AS (
    SELECT bucket_name, object_key, [
        CASE WHEN has_pii THEN 'PII' END,
        CASE WHEN list_has_any(types, ['name', 'contact', 'location']) THEN 'PDPA' END,
        CASE WHEN list_contains(types, 'name') AND len(types) > 1 THEN 'GDPR' END,
        CASE WHEN list_contains(types, 'financial') THEN 'Financial' END,
        CASE WHEN list_has_any(types, ['name', 'id']) OR contains(lower(names), 'customer') THEN 'Customer Data' END,
        CASE WHEN has_pii THEN 'Sensitive' END
    ] AS tags
    FROM model_classification
    JOIN csv_objects USING (bucket_name, object_key)
    LEFT JOIN model_findings ON subject_qn = path
    WHERE outcome = 'parsed'
)
SELECT bucket_name, object_key, coalesce(array_to_string(tags, ', '), '') AS tag_list, list_count(tags) AS tag_count
FROM tagged
