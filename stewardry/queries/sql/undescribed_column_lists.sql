-- What the prompt on a table's columns is made from.
SELECT table_qn, string_split(table_qn, '/')[-1] AS table_name, count(*) AS column_count,
    string_agg(column_name, ', ' ORDER BY column_name) AS column_list
FROM catalog_columns
WHERE concat(user_description, description) = ''
GROUP BY ALL
