SELECT catalog_assets.*, scanned_as,
    coalesce(pii_metadata.has_pii = 'Yes', false) AS has_pii,
    coalesce(pii_metadata.sensitivity_level, 'Low') AS level,
    [trim(piece, e' \t\r\n') FOR piece IN string_split(pii_metadata.pii_types, ',')] AS types
FROM catalog_assets
JOIN (VALUES ('postgres'), ('s3'), ('snowflake')) AS sources(scanned_as) ON CASE scanned_as
    WHEN 's3' THEN type_name = 'S3Object'
    ELSE type_name = 'Table' AND contains(connection_name, scanned_as)
END
WHERE status = 'ACTIVE'
