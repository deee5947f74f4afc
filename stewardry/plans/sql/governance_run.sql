-- uses: catalog_lineage_run, rule_classification, rule_compliance_tags, rebuilt_neighbor_counts
SELECT bucket_name, count(*) AS assets_cataloged,
    count(*) FILTER (action = 'created') AS assets_created,
    count(*) FILTER (lineage_outcome = 'matched') AS lineage_objects,
    sum(column_links)::BIGINT AS column_links,
    count(*) FILTER (has_pii) AS pii_assets,
    count(tag_id) AS tagged_assets,
    coalesce(sum(live_count) FILTER (has_pii), 0)::BIGINT AS propagated_to,
    coalesce(sum(other_count) FILTER (has_pii), 0)::BIGINT AS failed
FROM catalog_lineage_run
JOIN rule_classification USING (bucket_name, object_key)
LEFT JOIN (SELECT * FROM rule_compliance_tags WHERE tag_no = 1) USING (bucket_name, object_key)
LEFT JOIN rebuilt_neighbor_counts USING (bucket_name, object_key)
GROUP BY ALL
