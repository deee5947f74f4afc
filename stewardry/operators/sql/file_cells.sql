-- One row per data row and column. The cell is null where it is missing.
-- uses: split_lines, readable_files
WITH data_rows AS (
    SELECT bucket_name, object_key, list_resize(fields, len(header)) AS padded,
        row_number() OVER (PARTITION BY bucket_name, object_key ORDER BY line_no) AS row_no
    FROM split_lines JOIN readable_files USING (bucket_name, object_key)
    WHERE line_no > 1 AND len(fields) <= len(header)
)
SELECT bucket_name, object_key, row_no, generate_subscripts(padded, 1)::INT AS column_no,
    unnest([
        CASE WHEN value NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN') THEN value END FOR value IN padded
    ]) AS cell
FROM data_rows
