-- Per name, the oldest active table of the source and of the warehouse.
SELECT asset_name AS table_name,
    arg_min(qualified_name, asset_id) FILTER (connection_name = 'postgres-main') AS source_qn,
    arg_min(qualified_name, asset_id) FILTER (connection_name = 'snowflake-main') AS warehouse_qn
FROM catalog_assets
WHERE status = 'ACTIVE' AND type_name = 'Table' AND connection_name IN ('postgres-main', 'snowflake-main')
GROUP BY ALL
