SELECT connection_qn, batch_no, count(*) AS process_count, min(process_id) AS first_process_id,
    max(process_id) AS last_process_id
FROM (
    SELECT *, (row_number() OVER (PARTITION BY connection_qn ORDER BY process_id) - 1) // 20 AS batch_no
    FROM lineage_processes
    WHERE status = 'ACTIVE'
)
GROUP BY ALL
