-- uses: csv_objects, file_columns, column_description_parse, file_column_mapping, table_column_listing
WITH offers AS (
    SELECT bucket_name, object_key, column_no, side AS origin, arg_max(description, order_rank) AS description
    FROM file_column_mapping JOIN table_column_listing USING (column_id)
    GROUP BY ALL
    UNION ALL
    SELECT bucket_name, object_key, column_no, 'model', description
    FROM csv_objects
    JOIN file_columns USING (bucket_name, object_key)
    JOIN column_description_parse AS answers ON table_qn = path AND answers.column_name = file_columns.column_name
    WHERE NOT failed
)
-- The origins rank as they sort: model, source, warehouse.
SELECT bucket_name, object_key, column_no, column_name, coalesce(min(usable.origin), 'missing') AS origin,
    arg_min(description, usable.origin) AS description
FROM csv_objects
JOIN file_columns USING (bucket_name, object_key)
LEFT JOIN (FROM offers WHERE trim(description, e' \t\r\n') <> '') AS usable USING (bucket_name, object_key, column_no)
GROUP BY ALL
