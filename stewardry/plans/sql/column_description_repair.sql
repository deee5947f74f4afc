-- uses: named_tables, column_description_parse
WITH curated AS (
    SELECT warehouse_qn AS table_qn, column_name, 'dictionary' AS origin, description
    FROM named_tables JOIN column_dictionary USING (table_name)
), texts AS (
    SELECT * FROM curated
    UNION ALL
    SELECT table_qn, column_name, 'model', description
    FROM column_description_parse
    SEMI JOIN (SELECT unnest([source_qn, warehouse_qn]) AS table_qn FROM named_tables) USING (table_qn)
    ANTI JOIN curated USING (table_qn)
    WHERE NOT failed AND description IS NOT NULL
)
SELECT column_id, table_qn, column_name, origin, catalog_columns.user_description AS old_user_description,
    texts.description AS user_description
FROM catalog_columns JOIN texts USING (table_qn, column_name)
