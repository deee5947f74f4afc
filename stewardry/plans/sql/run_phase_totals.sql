-- uses: governance_run, run_metrics_summary
WITH counters AS (
    SELECT [sum(assets_cataloged), sum(lineage_objects), sum(pii_assets)] AS items FROM governance_run
)
SELECT operation_name, phase_no, true AS succeeded, coalesce(items[phase_no], 0)::BIGINT AS item_count,
    coalesce(earlier.total_operations, 0) + 1 AS total_operations,
    coalesce(earlier.failed_operations, 0) AS failed_operations,
    100 * (coalesce(successful_operations, 0) + 1) / (coalesce(earlier.total_operations, 0) + 1) AS success_rate
FROM counters, (VALUES ('s3_discovery', 1), ('lineage_building', 2), ('ai_enhancement', 3)) AS _(operation_name, phase_no)
LEFT JOIN run_metrics_summary AS earlier USING (operation_name)
