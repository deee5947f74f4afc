-- Each type of personal data: the names that reveal it, and its levels from 1, Low, to 4, Restricted.
SELECT * FROM (VALUES
    (1, 'email', 'mail', 2, 2, 1),
    (2, 'phone', 'phone|tel|mobile|cell|contact', 2, 2, 1),
    (3, 'name', 'name|first|last|full', 2, 2, 1),
    (4, 'address', 'address|street|city|zip|postal|location', 2, 2, 1),
    (5, 'id', 'id|ssn|social|passport|license', 3, 3, 2),
    (6, 'financial', 'account|card|credit|bank|routing|payment', 3, 3, 2),
    (7, 'health', 'health|medical|insurance|diagnosis|treatment', 4, 3, 3),
    (8, 'biometric', 'biometric|fingerprint|facial|retina|dna', 4, 3, 2)
) AS rules(type_no, pii_type, pattern, c, i, a)
