-- uses: csv_objects, readable_files, latest_responses, catalog_sync, model_classification, compliance_tag_assignment
WITH drafts AS (
    SELECT bucket_name, object_key, response_text IS NULL AS used_fallback, coalesce(
        trim(response_text, e' \t\r\n'),
        'Data file containing ' || coalesce(len(header), 0) || ' columns of business data.'
    ) AS draft
    FROM csv_objects
    LEFT JOIN readable_files USING (bucket_name, object_key)
    LEFT JOIN latest_responses ON subject_qn = path AND task_name = 'asset_description'
), blocks AS (
    SELECT bucket_name, object_key, concat(
        e'\n\nPII Classification:\n- Has PII: ', CASE WHEN has_pii THEN 'Yes' ELSE 'No' END,
        e'\n- PII Types: ', CASE WHEN has_pii THEN pii_types ELSE 'None' END,
        e'\n- Sensitivity Level: ', sensitivity_level, e'\n',
        CASE WHEN has_pii THEN '- Sensitive Columns: ' || sensitive_columns || e'\n' END,
        e'\nCIA Rating:\n- Confidentiality: ', confidentiality,
        e'\n- Integrity: ', integrity,
        e'\n- Availability: ', availability, e'\n'
    ) AS block
    FROM model_classification
)
SELECT bucket_name, object_key, qualified_name, draft AS description, used_fallback,
    concat(draft, block) AS user_description, catalog_tags
FROM drafts
JOIN catalog_sync USING (bucket_name, object_key)
JOIN compliance_tag_assignment USING (bucket_name, object_key)
LEFT JOIN blocks USING (bucket_name, object_key)
