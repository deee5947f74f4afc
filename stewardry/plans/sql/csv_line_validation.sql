-- uses: split_lines, readable_files
WITH classed AS (
    SELECT bucket_name, object_key, header IS NOT NULL AS readable, CASE
        WHEN line_no <= 1 THEN NULL
        WHEN line_text IS NULL THEN 'undecodable'
        WHEN line_text = '' THEN 'empty'
        WHEN fields IS NULL THEN 'broken'
        WHEN header IS NULL THEN 'unchecked'
        WHEN len(fields) > len(header) THEN 'long'
        WHEN len(fields) < len(header) THEN 'short'
        ELSE 'good'
    END AS class
    FROM split_lines LEFT JOIN readable_files USING (bucket_name, object_key)
)
SELECT bucket_name, object_key, readable, count(class) AS line_count,
    count(*) FILTER (class = 'undecodable') AS undecodable_lines,
    count(*) FILTER (class = 'empty') AS empty_lines,
    count(*) FILTER (class = 'broken') AS broken_lines,
    count(*) FILTER (class = 'unchecked') AS unchecked_lines,
    count(*) FILTER (class = 'long') AS long_lines,
    count(*) FILTER (class = 'short') AS short_lines,
    count(*) FILTER (class = 'good') AS good_lines
FROM classed
GROUP BY ALL
