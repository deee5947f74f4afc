-- uses: column_pii_types, csv_objects, model_classification, model_column_verdicts
WITH judged AS (
    SELECT lower(column_name) AS column_key, is_sensitive AS by_rule, EXISTS (
        SELECT * FROM model_column_verdicts AS verdicts
        WHERE subject_qn = path AND verdicts.column_name = typed.column_name AND counts_as_pii
    ) AS by_model
    FROM column_pii_types AS typed
    JOIN csv_objects USING (bucket_name, object_key)
    JOIN model_classification USING (bucket_name, object_key)
    WHERE outcome = 'parsed'
)
SELECT column_key,
    count(*) FILTER (by_rule AND by_model) AS both_count,
    count(*) FILTER (by_rule AND NOT by_model) AS rule_only_count,
    count(*) FILTER (NOT by_rule AND by_model) AS model_only_count,
    count(*) FILTER (NOT by_rule AND NOT by_model) AS neither_count,
    (both_count + neither_count) / count(*) AS agreement
FROM judged
GROUP BY column_key
