-- uses: schema_drift_detection, lineage_table_match, active_columns, lineage_paths
WITH loaded AS (
    SELECT bucket_name, object_key, drift.column_key, change_kind,
        CASE WHEN warehouse_qn IS NULL THEN 'no_table' WHEN name IS NULL THEN 'no_column'
            WHEN name = drift.column_key THEN 'exact' ELSE 'similar' END AS match_kind,
        column_id, column_name AS warehouse_column, warehouse_qn
    FROM schema_drift_detection AS drift
    JOIN lineage_table_match USING (bucket_name, object_key)
    LEFT JOIN (SELECT *, trim(column_key, e' \t\r\n') AS name FROM active_columns) ON table_qn = warehouse_qn AND (
        contains(name, drift.column_key) OR contains(drift.column_key, name)
        OR translate(name, '_-', '') = translate(drift.column_key, '_-', '')
    )
    WHERE change_kind <> 'added'
    QUALIFY row_number() OVER (
        PARTITION BY bucket_name, object_key, drift.column_key ORDER BY name <> drift.column_key, place
    ) = 1
)
SELECT loaded.* EXCLUDE (warehouse_qn), count(fed.column_id) AS dependant_columns,
    count(DISTINCT fed.table_qn) FILTER (fed.table_qn <> warehouse_qn) AS dependant_tables
FROM loaded
LEFT JOIN lineage_paths ON type_name = 'ColumnProcess' AND origin <> target
    AND origin = warehouse_qn || '/' || warehouse_column
LEFT JOIN active_columns AS fed ON target = fed.table_qn || '/' || fed.column_name
GROUP BY ALL
