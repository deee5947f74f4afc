-- What the prompt on personal data is made from.
-- uses: csv_objects, csv_schema_inference
SELECT bucket_name, object_key, count(*) AS column_count,
    'S3 object containing data with ' || count(*) || ' columns' AS table_description,
    to_json([{
        table_name: object_key,
        table_description: table_description,
        columns: list({
            column_name: column_name,
            column_qualified_name: object_key || '.' || column_name,
            column_description: 'Sample values: ' || coalesce(nullif(sample_values, ''), 'N/A'),
            column_data_type: inferred_type
        } ORDER BY column_no)
    }])::VARCHAR AS payload
FROM csv_objects JOIN csv_schema_inference USING (bucket_name, object_key)
GROUP BY bucket_name, object_key
