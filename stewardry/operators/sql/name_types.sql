-- uses: pii_rules, file_columns
SELECT *
FROM (SELECT column_name FROM file_columns UNION SELECT column_name FROM catalog_columns)
JOIN pii_rules ON list_bool_or([contains(lower(column_name), word) FOR word IN string_split(pattern, '|')])
