-- uses: file_columns, file_cells
SELECT bucket_name, object_key, column_no, column_name, count(cell) AS value_count,
    count(*) FILTER (regexp_matches(cell, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')) AS email_count,
    count(*) FILTER (regexp_matches(cell, '(?:\+\d{1,3}[ -]?)?\(?\d{3}\)?[ -]\d{3}[ -]\d{4}')) AS phone_count,
    count(*) FILTER (regexp_matches(cell, '\b(?:\d{4}[- ]?){3}\d{4}\b')) AS financial_count,
    concat_ws(
        ', ',
        CASE WHEN email_count >= 0.8 * nullif(value_count, 0) THEN 'email' END,
        CASE WHEN phone_count >= 0.8 * nullif(value_count, 0) THEN 'phone' END,
        CASE WHEN financial_count >= 0.8 * nullif(value_count, 0) THEN 'financial' END
    ) AS flagged_types
FROM file_columns LEFT JOIN file_cells USING (bucket_name, object_key, column_no)
GROUP BY bucket_name, object_key, column_no, column_name
