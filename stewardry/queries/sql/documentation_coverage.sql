-- uses: active_columns
WITH covered AS (
    SELECT * REPLACE (coalesce(connection_name, '') AS connection_name)
    FROM catalog_assets
    WHERE status = 'ACTIVE' AND type_name IN ('Table', 'View', 'S3Object')
), of_assets AS (
    SELECT connection_name, count(*) AS asset_count,
        count(*) FILTER (concat(user_description, description) <> '') AS described_assets,
        count(*) FILTER (len(owner_users) > 0 OR len(owner_groups) > 0) AS owned_assets,
        count(*) FILTER (readme <> '') AS readme_assets
    FROM covered
    GROUP BY ALL
), of_columns AS (
    SELECT connection_name, count(column_id) AS column_count,
        count(*) FILTER (concat(user_description, description) <> '') AS described_columns
    FROM (SELECT DISTINCT connection_name, qualified_name FROM covered)
    LEFT JOIN active_columns ON table_qn = qualified_name
    GROUP BY ALL
)
SELECT *, 100 * described_columns / nullif(column_count, 0) AS column_coverage
FROM of_assets JOIN of_columns USING (connection_name)
