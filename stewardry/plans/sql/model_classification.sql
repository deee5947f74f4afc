-- uses: csv_objects, readable_files, pii_outcomes, model_findings
SELECT bucket_name, object_key, coalesce(answers.outcome, 'failed') AS outcome, types IS NOT NULL AS has_pii,
    coalesce(array_to_string(types, ', '), '') AS pii_types,
    coalesce(names, '') AS sensitive_columns,
    CASE WHEN has_pii THEN 'Medium' ELSE 'Low' END AS sensitivity_level,
    sensitivity_level AS confidentiality,
    sensitivity_level AS integrity,
    'Low' AS availability,
    CASE answers.outcome WHEN 'parsed' THEN 0.9 WHEN 'empty' THEN 0.5 ELSE 0 END::DOUBLE AS confidence
FROM csv_objects
JOIN readable_files USING (bucket_name, object_key)
LEFT JOIN pii_outcomes AS answers ON subject_qn = path
LEFT JOIN model_findings USING (subject_qn)
WHERE answers.outcome IS DISTINCT FROM 'no_json'
