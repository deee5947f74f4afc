-- What the prompt on a glossary item is made from.
-- uses: glossary_listing
SELECT asset_id, item_type,
    CASE item_type WHEN 'term' THEN 'Term Name: ' ELSE 'Category Name: ' END || asset_name
        || e'\nCurrent Description: ' || coalesce(nullif(description, ''), 'No description provided') AS prompt_context
FROM glossary_listing
WHERE asset_name <> ''
