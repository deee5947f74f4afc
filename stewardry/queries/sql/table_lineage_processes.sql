-- uses: lineage_table_match, catalog_sync
WITH matches AS (
    SELECT table_name AS t, object_key AS k, source_qn, warehouse_qn, qualified_name,
        's3://' || bucket_name || '/' || object_key AS url, 'default/postgres/1700000101' AS connection_qn
    FROM lineage_table_match JOIN catalog_sync USING (bucket_name, object_key)
    WHERE outcome = 'matched'
)
SELECT DISTINCT 'etl' AS process_kind, source_qn AS input_qn, warehouse_qn AS output_qn,
    format('ETL: {0} → {0}', t) AS process_name, connection_qn, NULL AS source_url,
    format('End-to-end lineage from {0} to {0}, intermediated by S3.', t) AS description,
    format('-- {} reaches the warehouse through CSV exports', t) AS sql_text
FROM matches
UNION ALL
SELECT 'extract', source_qn, qualified_name, format('Extract: {} → {}', t, k), connection_qn, url,
    format('Extract data from PostgreSQL {} to S3 object {}', t, k), format('-- {} is exported to {}', t, url)
FROM matches
UNION ALL
SELECT 'load', qualified_name, warehouse_qn, format('Load: {} → {}', k, t), connection_qn, NULL,
    format('Load data from S3 object {} to Snowflake table {}', k, t), format('-- {} is loaded from {}', t, url)
FROM matches
