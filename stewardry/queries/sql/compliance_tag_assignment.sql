-- uses: csv_objects, model_compliance_tags, rule_compliance_tags, tag_rules
WITH by_rules AS (
    SELECT bucket_name, object_key, string_agg(tag_id, ', ' ORDER BY tag_no) AS ids,
        concat_ws(', ', string_agg(catalog_tag, ', ' ORDER BY tag_no), CASE WHEN min(rule_no) <= 3 THEN 'PII' END)
            AS translated
    FROM rule_compliance_tags JOIN tag_rules USING (tag_id)
    GROUP BY bucket_name, object_key
)
SELECT bucket_name, object_key, CASE WHEN tag_list IS NULL THEN 'rules' ELSE 'model' END AS tag_source,
    coalesce(tag_list, ids, '') AS raw_tags, coalesce(tag_list, translated, '') AS catalog_tags
FROM csv_objects
LEFT JOIN model_compliance_tags USING (bucket_name, object_key)
LEFT JOIN by_rules USING (bucket_name, object_key)
