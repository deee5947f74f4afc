-- uses: csv_objects, file_columns
WITH tagged AS (
    SELECT bucket_name, object_key, [
        CASE WHEN bool_or(regexp_matches(name, 'email|phone|name|address|contact')) THEN 'singapore_pdpa' END,
        CASE WHEN bool_or(regexp_matches(name, 'account|payment|credit|bank|financial')) THEN 'financial_sensitive' END,
        CASE WHEN bool_or(regexp_matches(name, 'customer|client|user')) THEN 'gdpr_equivalent' END,
        CASE WHEN bool_or(contains(name, 'id') OR contains(lower(object_key), 'indonesia')) THEN 'indonesia_pp71' END
    ] AS tags
    FROM csv_objects LEFT JOIN (SELECT *, lower(column_name) AS name FROM file_columns) USING (bucket_name, object_key)
    GROUP BY bucket_name, object_key
)
SELECT bucket_name, object_key, coalesce(array_to_string(tags, ', '), '') AS tag_list, list_count(tags) AS tag_count
FROM tagged
