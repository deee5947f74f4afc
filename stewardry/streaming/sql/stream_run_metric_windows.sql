SELECT date_trunc('day', start_time AT TIME ZONE 'UTC')::TIMESTAMP AS window_start, operation_name,
    window_start + INTERVAL 1 DAY AS window_end,
    count(*) AS total_operations,
    count(*) FILTER (succeeded) AS successful_operations,
    count(*) FILTER (NOT succeeded) AS failed_operations,
    sum(duration_s) AS total_duration,
    avg(duration_s) AS average_duration,
    100 * successful_operations / total_operations AS success_rate
FROM (SELECT DISTINCT * FROM run_metrics)
GROUP BY window_start, operation_name
