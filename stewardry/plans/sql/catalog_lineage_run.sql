-- uses: catalog_sync, lineage_table_match, rebuilt_asset_processes, end_to_end_column_map
WITH mentions AS (
    SELECT qualified_name, count(*) AS mention_count
    FROM rebuilt_asset_processes, unnest(list_distinct(list_concat(input_qns, output_qns))) AS names(qualified_name)
    GROUP BY ALL
), links AS (
    SELECT bucket_name, object_key, count(*) AS link_count FROM end_to_end_column_map WHERE mapped GROUP BY ALL
)
SELECT bucket_name, object_key, action, qualified_name, outcome AS lineage_outcome,
    coalesce(mention_count, 0) AS process_count, coalesce(link_count, 0) AS column_links
FROM catalog_sync
JOIN lineage_table_match USING (bucket_name, object_key)
LEFT JOIN links USING (bucket_name, object_key)
LEFT JOIN mentions USING (qualified_name)
