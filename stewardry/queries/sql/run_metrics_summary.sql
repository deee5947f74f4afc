SELECT CASE grouping(phases.operation_name) WHEN 1 THEN 'all' ELSE 'operation' END AS scope,
    coalesce(phases.operation_name, '') AS operation_name,
    count(*) AS total_operations,
    count(*) FILTER (succeeded) AS successful_operations,
    count(*) FILTER (NOT succeeded) AS failed_operations,
    coalesce(sum(duration_s), 0) AS total_duration,
    coalesce(avg(duration_s), 0) AS average_duration,
    coalesce(100 * successful_operations / nullif(total_operations, 0), 0) AS success_rate
FROM (SELECT DISTINCT * FROM run_metrics) AS phases
GROUP BY ROLLUP (phases.operation_name)
