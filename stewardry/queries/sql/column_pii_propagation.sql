-- uses: active_columns, name_types, lineage_paths
WITH owned AS (
    SELECT table_qn || '/' || column_name AS name, type_no, pii_type
    FROM active_columns JOIN name_types USING (column_name)
    GROUP BY ALL
), inherited AS (
    SELECT target AS name, type_no, pii_type
    FROM lineage_paths JOIN owned ON name = origin
    WHERE type_name = 'ColumnProcess'
    EXCEPT
    SELECT * FROM owned
)
SELECT column_id, table_qn, column_name, coalesce(own.types, '') AS own_types, gained.types AS inherited_types
FROM active_columns
JOIN (SELECT name, string_agg(pii_type, ', ' ORDER BY type_no) AS types FROM inherited GROUP BY ALL) AS gained
    ON name = table_qn || '/' || column_name
LEFT JOIN (SELECT name, string_agg(pii_type, ', ' ORDER BY type_no) AS types FROM owned GROUP BY ALL) AS own
    USING (name)
