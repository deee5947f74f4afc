-- uses: model_column_verdicts
WITH counting AS (
    SELECT *, entry_no = min(entry_no) OVER (PARTITION BY subject_qn, pii_type) AS is_first
    FROM model_column_verdicts
    WHERE counts_as_pii
)
SELECT subject_qn, list(pii_type ORDER BY entry_no) FILTER (is_first) AS types,
    string_agg(column_name, ', ' ORDER BY entry_no) AS names
FROM counting
GROUP BY ALL
