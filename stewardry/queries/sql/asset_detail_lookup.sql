WITH details AS (
    SELECT qualified_name, type_name, asset_id, asset_name,
        coalesce(nullif(user_description, ''), description, '') AS description,
        coalesce(readme, '') AS readme,
        coalesce(array_to_string(owner_users, ', '), '') AS owner_users,
        coalesce(array_to_string(owner_groups, ', '), '') AS owner_groups,
        certificate_status, announcement.title AS announcement_title, announcement.message AS announcement_message,
        created_by, updated_by, epoch_ms(create_time_ms) AS create_time, epoch_ms(update_time_ms) AS update_time
    FROM catalog_assets
    WHERE status = 'ACTIVE'
)
SELECT request_id,
    CASE WHEN coalesce(asset_qn, '') = '' THEN 'invalid' WHEN asset_id IS NULL THEN 'not_found' ELSE 'found' END
        AS outcome,
    details.* EXCLUDE (qualified_name, type_name)
FROM (SELECT DISTINCT * FROM lookup_requests WHERE request_kind = 'details')
LEFT JOIN details ON qualified_name = nullif(asset_qn, '')
    AND type_name = CASE asset_type WHEN 's3' THEN 'S3Object' ELSE 'Table' END
