-- uses: lineage_rebuild
WITH stored AS (
    SELECT type_name, coalesce(array_to_string(input_qns, '|'), '') AS input_list,
        coalesce(array_to_string(output_qns, '|'), '') AS output_list, count(*) AS copies
    FROM lineage_processes
    WHERE status = 'ACTIVE' AND connection_qn = 'default/postgres/1700000101'
    GROUP BY ALL
), derived AS (
    SELECT type_name, input_list, output_list, count(*) AS copies FROM lineage_rebuild WHERE origin = 'new' GROUP BY ALL
)
SELECT type_name, input_list, output_list, coalesce(stored.copies, 0) AS stored_count,
    coalesce(derived.copies, 0) AS derived_count,
    CASE WHEN derived_count > stored_count THEN 'added' WHEN derived_count = 0 THEN 'removed' ELSE 'merged' END
        AS change_kind
FROM stored FULL JOIN derived USING (type_name, input_list, output_list)
WHERE stored_count <> derived_count
