-- uses: lineage_table_match, end_to_end_column_map, file_column_mapping, schema_entries, active_columns
WITH trails AS (
    SELECT bucket_name, object_key,
        string_agg(e'\n  • ' || source_column || ' → ' || file_column || ' → ' || warehouse_column, '' ORDER BY place)
            AS items
    FROM end_to_end_column_map JOIN active_columns ON column_id = source_column_id
    GROUP BY ALL
), counted AS (
    SELECT *,
        (SELECT count(*) FROM active_columns WHERE table_qn = source_qn) AS in_source,
        (SELECT count(*) FROM active_columns WHERE table_qn = warehouse_qn) AS in_warehouse,
        (
            SELECT count(*) FROM file_column_mapping AS mapping
            WHERE side = 'source'
                AND mapping.bucket_name = matches.bucket_name AND mapping.object_key = matches.object_key
        ) AS mapped
    FROM lineage_table_match AS matches
    WHERE outcome = 'matched'
)
SELECT bucket_name, object_key, concat(
    'Data lineage for ', table_name, ' with detailed column mappings:',
    e'\n\n📊 COLUMN MAPPINGS:' || items,
    e'\n\n📄 S3 SCHEMA (' || len(entries) || e' columns):\n  • ' || array_to_string(entries[1:5], e'\n  • '),
    CASE WHEN len(entries) > 5 THEN e'\n  • ... and ' || (len(entries) - 5) || ' more columns' END,
    e'\n\n📈 MAPPING STATISTICS:',
    e'\n  • PostgreSQL columns: ', in_source,
    e'\n  • S3 columns: ', coalesce(len(entries), 0),
    e'\n  • Snowflake columns: ', in_warehouse,
    e'\n  • Successfully mapped: ', mapped,
    CASE WHEN mapped > 0 THEN printf(e'\n  • Match rate: %.1f%%', mapped / in_source * 100) END
) AS mapping_text
FROM counted LEFT JOIN trails USING (bucket_name, object_key) LEFT JOIN schema_entries USING (bucket_name, object_key)
