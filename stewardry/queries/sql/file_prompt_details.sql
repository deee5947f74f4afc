-- What the prompt on a file is made from.
-- uses: csv_objects, csv_schema_inference
SELECT bucket_name, object_key, count(column_no) AS column_count,
    coalesce(string_agg(
        format(e'- {} ({}): Examples: {}\n', column_name, inferred_type, coalesce(nullif(sample_values, ''), 'N/A')),
        '' ORDER BY column_no
    ) FILTER (column_no <= 10), '') AS column_details
FROM csv_objects LEFT JOIN csv_schema_inference USING (bucket_name, object_key)
GROUP BY ALL
