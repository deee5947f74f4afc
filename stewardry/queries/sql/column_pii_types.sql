-- uses: file_columns, name_types
SELECT bucket_name, object_key, column_no, column_name,
    coalesce(string_agg(pii_type, ', ' ORDER BY type_no), '') AS pii_types, count(pii_type) > 0 AS is_sensitive
FROM file_columns LEFT JOIN name_types USING (column_name)
GROUP BY ALL
