-- Each regulatory tag: the types that call for it, how many types it takes in all, and its catalog tag.
SELECT * FROM (VALUES
    (1, 'singapore_pdpa', ['email', 'phone', 'name', 'address', 'id'], 1, 'PDPA',
        'Singapore Personal Data Protection Act'),
    (2, 'indonesia_pp71', ['email', 'id', 'financial'], 1, 'Sensitive', 'Indonesia PP No. 71/2019'),
    (3, 'gdpr_equivalent', ['name'], 2, 'GDPR', 'GDPR Equivalent Protection'),
    (4, 'financial_sensitive', ['financial'], 1, 'Financial', 'Financial Sensitive Data'),
    (5, 'customer_data', ['name'], 1, 'Customer Data', 'Customer Data Protection Required'),
    (6, 'hr_restricted', [], 1, 'Sensitive', NULL),
    (7, 'transaction_audit', [], 1, 'Financial', NULL)
) AS rules(rule_no, tag_id, any_of, least_types, catalog_tag, display_name)
