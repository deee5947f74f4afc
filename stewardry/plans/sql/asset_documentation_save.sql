WITH winners AS (
    SELECT *
    FROM description_edits
    WHERE edit_kind = 'readme' OR edit_kind = 'asset_description' AND new_text <> ''
    QUALIFY row_number() OVER (PARTITION BY asset_qn, edit_kind ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT asset_id, coalesce(texts.new_text, description) AS description,
    coalesce(texts.new_text, user_description) AS user_description,
    CASE WHEN readmes.edit_id IS NULL THEN readme ELSE readmes.new_text END AS readme,
    texts.edit_id AS description_edit_id, readmes.edit_id AS readme_edit_id
FROM catalog_assets
LEFT JOIN winners AS texts ON texts.asset_qn = qualified_name AND texts.edit_kind = 'asset_description'
LEFT JOIN winners AS readmes ON readmes.asset_qn = qualified_name AND readmes.edit_kind = 'readme'
WHERE coalesce(texts.edit_id, readmes.edit_id) IS NOT NULL
