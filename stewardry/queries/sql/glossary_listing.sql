SELECT asset_id, CASE WHEN contains(lower(type_name), 'category') THEN 'category' ELSE 'term' END AS item_type,
    asset_name, qualified_name,
    coalesce(nullif(description, ''), user_description, '') AS description,
    coalesce(readme, '') AS readme,
    CASE WHEN item_type = 'term' THEN nullif(assets.category_qn, '') END AS category_qn,
    item_type = 'term' AND nullif(assets.category_qn, '') IS NULL AS uncategorized
FROM catalog_assets AS assets
WHERE status = 'ACTIVE' AND regexp_matches(lower(type_name), 'glossary|term')
