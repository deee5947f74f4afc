-- uses: asset_documentation_save, column_description_save, asset_description_drafts, glossary_readme_drafts
-- uses: missing_description_fill
WITH saved AS (
    SELECT * FROM asset_documentation_save
    UNION ALL
    SELECT asset_id, description, user_description, readme, NULL, NULL
    FROM catalog_assets ANTI JOIN asset_documentation_save USING (asset_id)
), items AS (
    SELECT 'asset' AS item_kind, asset_id AS item_id, description_edit_id AS edit_id,
        coalesce(nullif(user_description, ''), description, '') AS text,
        CASE WHEN NOT used_fallback THEN draft END AS draft
    FROM asset_description_drafts JOIN saved USING (asset_id)
    UNION ALL
    SELECT 'glossary', asset_id, readme_edit_id, coalesce(readme, ''), CASE WHEN NOT used_fallback THEN draft END
    FROM glossary_readme_drafts JOIN saved USING (asset_id)
    UNION ALL
    SELECT 'column', column_id, edit_id, coalesce(nullif(edited.user_description, ''), description, ''),
        fills.user_description
    FROM column_description_save AS edited LEFT JOIN missing_description_fill AS fills USING (column_id)
)
SELECT item_kind, item_id,
    CASE WHEN text <> '' THEN if(edit_id IS NULL, 'catalog', 'edit') WHEN draft <> '' THEN 'model' ELSE 'missing' END
        AS origin,
    coalesce(nullif(text, ''), draft, '') AS final_text
FROM items
