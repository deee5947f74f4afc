-- uses: column_value_scan, column_pii_types
WITH named AS (
    SELECT *, string_agg(pii_types) OVER (PARTITION BY bucket_name, object_key) AS file_types FROM column_pii_types
), counted AS (
    SELECT *, unnest(['email', 'phone', 'financial']) AS pii_type,
        unnest([email_count, phone_count, financial_count]) AS match_count
    FROM column_value_scan
)
SELECT bucket_name, object_key, column_no, pii_type, column_name, match_count / value_count AS match_share,
    pii_types AS name_types, NOT contains(file_types, pii_type) AS file_missed
FROM counted JOIN named USING (bucket_name, object_key, column_no, column_name)
WHERE contains(flagged_types, pii_type) AND NOT contains(pii_types, pii_type)
