WITH texts AS (
    SELECT 'documents' AS source_table, doc_id AS record_id, text FROM documents
    UNION ALL SELECT 'pages', page_id, html FROM pages
    UNION ALL SELECT 'conversations', conv_id, text FROM conversations
)
SELECT source_table, record_id,
    sum(len(regexp_extract_all(text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')))::BIGINT AS email_count,
    sum(len(regexp_extract_all(text, '(?:\+\d{1,3}[ -]?)?\(?\d{3}\)?[ -]\d{3}[ -]\d{4}')))::BIGINT AS phone_count,
    sum(len(regexp_extract_all(text, '\b(?:\d{4}[- ]?){3}\d{4}\b')))::BIGINT AS financial_count
FROM texts
GROUP BY ALL
HAVING email_count + phone_count + financial_count > 0
