-- uses: column_types
SELECT bucket_name, object_key, max(row_count) AS sample_rows, list(column_name ORDER BY column_no) AS names,
    list(
        column_name || ' (' || type || ')'
            || CASE WHEN len(samples) > 0 THEN ' [e.g., ' || array_to_string(samples[1:2], ', ') || ']' ELSE '' END
        ORDER BY column_no
    ) AS entries
FROM column_types
WHERE scope = 'sample'
GROUP BY ALL
