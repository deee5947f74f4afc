-- uses: inventory_report_json, pii_rules
WITH series(chart, series_name, series_no, item) AS (
    SELECT 'by_pii_type', pii_type, type_no, pii_type FROM pii_rules
    UNION ALL
    VALUES
        ('by_source', 'postgres', 1, 'postgres_total'),
        ('by_source', 's3', 2, 's3_total'),
        ('by_source', 'snowflake', 3, 'snowflake_total'),
        ('by_sensitivity', 'High/Restricted', 1, 'high_sensitivity_assets'),
        ('by_sensitivity', 'Medium', 2, 'medium_sensitivity_assets'),
        ('by_sensitivity', 'Low', 3, 'low_sensitivity_assets')
)
SELECT chart, series_name, series_no, counts.asset_count, holding.asset_count AS with_pii
FROM series
JOIN inventory_report_json AS counts USING (item)
LEFT JOIN inventory_report_json AS holding ON holding.item = series_name || '_with_pii'
