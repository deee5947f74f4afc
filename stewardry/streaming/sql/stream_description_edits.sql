SELECT column_id, new_text AS user_description, edit_id, edited_at, editor,
    count(*) OVER (PARTITION BY column_id) AS edit_count
FROM (SELECT DISTINCT *, asset_qn AS table_qn FROM description_edits)
JOIN catalog_columns USING (table_qn, column_name)
WHERE edit_kind = 'column_description' AND has_changes AND trim(new_text, e' \t\r\n') <> ''
QUALIFY row_number() OVER (PARTITION BY column_id ORDER BY edited_at DESC, edit_id DESC) = 1
