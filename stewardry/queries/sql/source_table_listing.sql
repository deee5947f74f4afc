SELECT asset_id, connection_name, asset_name, qualified_name,
    coalesce(nullif(user_description, ''), assets.description, '') AS description,
    concat(user_description, assets.description) <> '' AS has_description,
    coalesce(len(owner_users) > 0 OR len(owner_groups) > 0, false) AS has_owners,
    coalesce(readme <> '', false) AS has_readme
FROM catalog_assets AS assets
WHERE status = 'ACTIVE' AND type_name = 'Table' AND connection_name IN ('postgres-main', 'snowflake-main')
