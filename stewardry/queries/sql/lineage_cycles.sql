-- uses: lineage_paths
SELECT there.origin AS qualified_name, min(there.target) AS cycle_qn, count(*) AS cycle_size,
    bool_or(there.origin = there.target AND there.hops = 1) AS has_self_loop
FROM lineage_paths AS there
JOIN lineage_paths AS back ON back.origin = there.target AND back.target = there.origin
WHERE there.type_name = 'Process' AND back.type_name = 'Process'
GROUP BY ALL
