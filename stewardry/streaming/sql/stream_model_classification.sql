-- uses: pii_outcomes, model_findings
SELECT subject_qn, response_id, outcome, types IS NOT NULL AS has_pii,
    coalesce(array_to_string(types, ', '), '') AS pii_types
FROM pii_outcomes LEFT JOIN model_findings USING (subject_qn)
