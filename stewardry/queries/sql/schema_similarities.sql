-- The similarity of every file without a warehouse table to every warehouse table that it shares a name with.
-- uses: lineage_table_match, file_columns, active_columns
WITH file_names AS (
    SELECT bucket_name, object_key, translate(lower(column_name), '_- ', '') AS name,
        count(*) OVER (PARTITION BY bucket_name, object_key) AS file_size
    FROM file_columns JOIN lineage_table_match USING (bucket_name, object_key)
    WHERE warehouse_qn IS NULL AND name <> ''
    GROUP BY bucket_name, object_key, name
), table_names AS (
    SELECT asset_id, translate(column_key, '_- ', '') AS name, count(*) OVER (PARTITION BY asset_id) AS table_size
    FROM catalog_assets AS assets JOIN active_columns ON table_qn = qualified_name
    WHERE assets.status = 'ACTIVE' AND type_name = 'Table' AND connection_name = 'snowflake-main' AND name <> ''
    GROUP BY asset_id, name
)
SELECT bucket_name, object_key, asset_id, count(*) / (file_size + table_size - count(*)) AS similarity
FROM file_names JOIN table_names USING (name)
GROUP BY bucket_name, object_key, asset_id, file_size, table_size
