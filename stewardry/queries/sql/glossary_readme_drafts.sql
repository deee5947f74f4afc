-- uses: glossary_listing, latest_responses
SELECT asset_id, item_type,
    coalesce(trim(response_text, e' \t\r\n'), concat(
        '# ', asset_name, e'\n\n## Overview\nThis is a business glossary ', item_type, ' that requires documentation.',
        e'\n\n', '**Current Description:** ' || nullif(description, ''),
        e'\n\n## Status\nREADME generation failed. Please manually update this content.',
        e'\n\n**Error:** ', coalesce(error_message, 'no response'), e'\n'
    )) AS draft,
    response_text IS NULL AS used_fallback
FROM glossary_listing LEFT JOIN latest_responses ON subject_qn = qualified_name AND task_name = 'glossary_readme'
