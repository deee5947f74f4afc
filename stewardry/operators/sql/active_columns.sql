SELECT *, lower(column_name) AS column_key,
    row_number() OVER (PARTITION BY table_qn ORDER BY coalesce(ordinal, 0), column_id) AS place
FROM catalog_columns
WHERE status = 'ACTIVE'
