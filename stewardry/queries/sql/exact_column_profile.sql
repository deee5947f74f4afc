-- uses: file_columns, file_cells
SELECT bucket_name, object_key, column_no, column_name, count(cell) AS value_count,
    count(row_no) - count(cell) AS missing_count, max(length(cell))::INT AS max_length,
    count(DISTINCT cell) AS distinct_count
FROM file_columns LEFT JOIN file_cells USING (bucket_name, object_key, column_no)
GROUP BY ALL
