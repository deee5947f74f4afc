SELECT process_id, process_name, (epoch_ms(TIMESTAMP '2025-07-01') - nullif(create_time_ms, 0)) / 1000 AS age_seconds
FROM lineage_processes
WHERE status = 'ACTIVE' AND type_name = 'Process' AND connection_qn = 'default/postgres/1700000101'
    AND regexp_matches(process_name, 'ETL:|Extract:|Load:') AND coalesce(age_seconds < 300, true)
