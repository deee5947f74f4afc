-- uses: csv_objects
WITH marks AS (
    SELECT bucket_name, try_cast(text || '+00' AS TIMESTAMPTZ) AS mark
    FROM (SELECT bucket_name, trim(last_run, e' \t\r\n') AS text FROM scan_state)
    WHERE regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?') AND text > '0001'
)
SELECT bucket_name, object_key, last_modified, size_bytes,
    coalesce(mark, TIMESTAMPTZ '2025-06-01 00:00:00+00') AS modified_since, mark IS NULL AS used_default
FROM csv_objects LEFT JOIN marks USING (bucket_name)
WHERE last_modified > modified_since
