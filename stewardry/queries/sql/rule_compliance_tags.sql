-- uses: rule_classification, tag_rules
SELECT bucket_name, object_key, tag_id,
    row_number() OVER (PARTITION BY bucket_name, object_key ORDER BY rule_no)::INT AS tag_no, display_name AS tag_name
FROM (SELECT *, string_split(pii_types, ', ') AS types FROM rule_classification WHERE has_pii)
JOIN tag_rules ON list_has_any(types, any_of) AND len(types) >= least_types
    OR tag_id = 'customer_data' AND contains(lower(sensitive_columns), 'customer')
