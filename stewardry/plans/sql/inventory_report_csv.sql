-- uses: inventoried_assets
SELECT asset_id, scanned_as, asset_name, qualified_name, type_name,
    coalesce([name FOR name IN ['postgres', 'snowflake', 's3'] IF contains(lower(qualified_name), name)][1], 'unknown')
        AS source_system,
    level AS sensitivity_level,
    coalesce(array_to_string([piece FOR piece IN types IF piece NOT IN ('', 'None')], ', '), '') AS pii_types,
    coalesce(array_to_string(
        [nullif(trim(piece, e' \t\r\n'), '') FOR piece IN string_split(pii_metadata.sensitive_columns, ',')], ', '
    ), '') AS sensitive_columns,
    coalesce(array_to_string(tag_names, ', '), '') AS compliance_tags,
    CASE WHEN cia_rating IS NOT NULL THEN coalesce(cia_rating.confidentiality, 'Low') END AS confidentiality,
    CASE WHEN cia_rating IS NOT NULL THEN coalesce(cia_rating.integrity, 'Low') END AS integrity,
    CASE WHEN cia_rating IS NOT NULL THEN coalesce(cia_rating.availability, 'Low') END AS availability
FROM inventoried_assets
WHERE has_pii
