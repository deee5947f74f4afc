SELECT column_id, table_qn, string_split(table_qn, '/')[-1] AS table_name, column_name,
    coalesce(data_type, '') AS data_type,
    coalesce(nullif(user_description, ''), listed.description, '') AS description,
    concat(user_description, listed.description) <> '' AS has_description,
    row_number() OVER (PARTITION BY table_qn ORDER BY column_name, column_id)::INT AS name_rank,
    row_number() OVER (PARTITION BY table_qn ORDER BY coalesce(ordinal, 0), column_id)::INT AS order_rank
FROM catalog_columns AS listed
