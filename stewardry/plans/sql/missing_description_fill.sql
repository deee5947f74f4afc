-- uses: column_description_parse
SELECT column_id, table_qn, column_name,
    CASE WHEN failed THEN 'failed' WHEN trim(answers.description, e' \t\r\n') <> '' THEN 'filled' ELSE 'unanswered' END
        AS outcome,
    CASE WHEN outcome = 'filled' THEN answers.description END AS user_description
FROM catalog_columns AS lacking
LEFT JOIN (SELECT DISTINCT * FROM column_description_parse) AS answers USING (table_qn, column_name)
WHERE concat(lacking.user_description, lacking.description) = ''
