WITH hits AS (
    SELECT bucket_name, object_key, line_no,
        regexp_matches(line_text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') AS email,
        regexp_matches(line_text, '(?:\+\d{1,3}[ -]?)?\(?\d{3}\)?[ -]\d{3}[ -]\d{4}') AS phone,
        regexp_matches(line_text, '\b(?:\d{4}[- ]?){3}\d{4}\b') AS financial
    FROM file_lines
    WHERE line_no > 1 AND line_text <> ''
)
SELECT bucket_name, object_key, count(*) AS line_count,
    count(*) FILTER (email) AS email_lines,
    count(*) FILTER (phone) AS phone_lines,
    count(*) FILTER (financial) AS financial_lines,
    min(line_no) FILTER (email OR phone OR financial) AS first_hit_line
FROM hits
GROUP BY ALL
