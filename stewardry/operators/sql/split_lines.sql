-- Every line with its field values, which are null if the line is null, empty or broken.
SELECT bucket_name, object_key, line_no, line_text,
    CASE WHEN text <> '' AND regexp_full_match(text || ',', '(("([^"]|"")*"|[^",][^,]*|),)+') THEN [
        CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
    ] END AS fields
FROM (
    SELECT *, CASE WHEN line_no = 1 THEN regexp_replace(line_text, '^\x{FEFF}', '') ELSE line_text END AS text
    FROM file_lines
)
