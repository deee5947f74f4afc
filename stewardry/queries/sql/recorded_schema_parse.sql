WITH marked AS (
    SELECT asset_id, string_split(description, 'Schema:')[2] AS typed, string_split(description, 'Columns:')[2] AS plain
    FROM catalog_assets
    WHERE type_name = 'S3Object'
), listed AS (
    SELECT asset_id, typed IS NOT NULL AS is_typed,
        coalesce(string_split(coalesce(string_split(typed, 'columns -')[2], typed), ';'), string_split(plain, ','))
            AS pieces
    FROM marked
)
SELECT asset_id, row_number() OVER (PARTITION BY asset_id ORDER BY place)::INT AS entry_no,
    trim(CASE WHEN is_typed THEN split_part(piece, '(', 1) ELSE piece END, e' \t\r\n') AS column_name,
    CASE WHEN is_typed THEN trim(split_part(split_part(piece, '(', 2), ')', 1), e' \t\r\n') ELSE 'unknown' END
        AS column_type
FROM (SELECT asset_id, is_typed, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place FROM listed)
WHERE CASE WHEN is_typed THEN contains(piece, '(') ELSE trim(piece, e' \t\r\n') <> '' END
