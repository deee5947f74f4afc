-- uses: named_tables, active_columns
WITH last_columns AS (
    SELECT * FROM active_columns QUALIFY place = max(place) OVER (PARTITION BY table_qn, column_key)
), in_source AS (
    SELECT table_name, column_key, column_name AS source_column, data_type AS source_type
    FROM named_tables JOIN last_columns ON table_qn = source_qn AND warehouse_qn IS NOT NULL
), in_warehouse AS (
    SELECT table_name, column_key, column_name AS warehouse_column, data_type AS warehouse_type
    FROM named_tables JOIN last_columns ON table_qn = warehouse_qn AND source_qn IS NOT NULL
)
SELECT table_name, column_key,
    CASE
        WHEN source_column IS NULL THEN 'warehouse_only'
        WHEN warehouse_column IS NULL THEN 'source_only'
        ELSE 'both'
    END AS presence,
    source_column, source_type, warehouse_column, warehouse_type
FROM in_source FULL JOIN in_warehouse USING (table_name, column_key)
