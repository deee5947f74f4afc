-- uses: csv_objects, file_columns, name_types, column_pii_types
WITH types AS (
    SELECT DISTINCT bucket_name, object_key, type_no, pii_type, c, i, a
    FROM file_columns JOIN name_types USING (column_name)
), sensitive AS (
    SELECT bucket_name, object_key, string_agg(column_name, ', ' ORDER BY column_no) AS names
    FROM column_pii_types
    WHERE is_sensitive
    GROUP BY ALL
)
SELECT bucket_name, object_key, names IS NOT NULL AS has_pii,
    coalesce(string_agg(pii_type, ', ' ORDER BY type_no), '') AS pii_types,
    coalesce(names, '') AS sensitive_columns,
    ['Low', 'Medium', 'High', 'Restricted'][coalesce(max(c), 1)] AS sensitivity_level,
    sensitivity_level AS confidentiality,
    ['Low', 'Medium', 'High'][coalesce(max(i), 1)] AS integrity,
    ['Low', 'Medium', 'High'][coalesce(max(a), 1)] AS availability,
    CASE WHEN has_pii THEN 0.85 ELSE 0.7 END::DOUBLE AS confidence
FROM csv_objects LEFT JOIN sensitive USING (bucket_name, object_key) LEFT JOIN types USING (bucket_name, object_key)
GROUP BY bucket_name, object_key, names
