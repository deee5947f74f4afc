-- The type of every file column, once over its first five data rows and once over all of them.
-- uses: file_columns, file_cells
WITH scoped_columns AS (
    SELECT *, unnest(['sample', 'full']) AS scope FROM file_columns
), scoped_cells AS (
    SELECT *, unnest(CASE WHEN row_no <= 5 THEN ['sample', 'full'] ELSE ['full'] END) AS scope FROM file_cells
)
SELECT bucket_name, object_key, column_no, column_name, scope,
    count(row_no) AS row_count,
    count(row_no) - count(cell) AS missing_count,
    CASE
        WHEN row_count = 0 THEN 'object'
        WHEN count(*) FILTER (regexp_full_match(cell, '[+-]?\d{1,18}')) = row_count THEN 'int64'
        WHEN count(*) FILTER (regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) = count(cell)
            THEN 'float64'
        WHEN count(*) FILTER (lower(cell) IN ('true', 'false')) = row_count THEN 'bool'
        ELSE 'object'
    END AS type,
    coalesce(list(cell ORDER BY row_no) FILTER (cell IS NOT NULL AND row_no <= 5), [])[1:3] AS samples
FROM scoped_columns LEFT JOIN scoped_cells USING (bucket_name, object_key, column_no, scope)
GROUP BY bucket_name, object_key, column_no, column_name, scope
