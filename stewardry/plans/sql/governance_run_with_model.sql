-- uses: insight_write_back, model_classification, rebuilt_neighbor_counts
SELECT bucket_name, count(*) AS assets_cataloged,
    count(*) FILTER (used_fallback) AS fallback_descriptions,
    count(outcome) AS pii_classifications,
    count(*) FILTER (has_pii) AS pii_assets,
    count(*) FILTER (catalog_tags <> '') AS tagged_assets,
    coalesce(sum(live_count) FILTER (has_pii), 0)::BIGINT AS propagated_to,
    coalesce(sum(other_count) FILTER (has_pii), 0)::BIGINT AS failed
FROM insight_write_back
LEFT JOIN model_classification USING (bucket_name, object_key)
LEFT JOIN rebuilt_neighbor_counts USING (bucket_name, object_key)
GROUP BY ALL
