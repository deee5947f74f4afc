-- uses: json_responses
SELECT subject_qn AS table_qn, member.key AS column_name,
    last(CASE WHEN member.type = 'VARCHAR' THEN member.value ->> '$' END ORDER BY member.id) AS description,
    false AS failed
FROM json_responses, json_each(document) AS member
WHERE task_name = 'column_descriptions'
GROUP BY ALL
UNION ALL
SELECT table_qn, column_name, 'Error during AI generation', true
FROM json_responses JOIN catalog_columns ON table_qn = subject_qn
WHERE task_name = 'column_descriptions' AND document IS NULL
