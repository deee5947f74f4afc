-- uses: stream_description_edits
SELECT column_id, description, coalesce(edits.user_description, catalog_columns.user_description) AS user_description,
    edit_id IS NOT NULL AS updated, edit_id
FROM catalog_columns LEFT JOIN stream_description_edits AS edits USING (column_id)
