-- uses: latest_responses
SELECT asset_id, CASE type_name WHEN 'Table' THEN 'table' ELSE 's3' END AS asset_type,
    coalesce(nullif(user_description, ''), description, '') AS current_description,
    coalesce(trim(response_text, e' \t\r\n'), format('This appears to be a {} asset named {}.', asset_type, asset_name))
        AS draft,
    response_text IS NULL AS used_fallback
FROM catalog_assets LEFT JOIN latest_responses ON subject_qn = qualified_name AND task_name = 'asset_description'
WHERE status = 'ACTIVE' AND type_name IN ('Table', 'S3Object')
