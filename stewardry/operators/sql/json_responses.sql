-- The latest responses with their JSON object, which is null unless it is standard JSON.
-- uses: latest_responses
WITH bodies AS (
    SELECT *,
        CASE task_name
            WHEN 'pii' THEN regexp_extract(response_text, '(?s)\{.*\}')
            ELSE trim(replace(replace(response_text, '```json', ''), '```', ''), e' \t\r\n')
        END AS body,
        regexp_replace(body, '"([^"\\]|\\.)*"|true|false|null', '0', 'g') AS skeleton
    FROM latest_responses
    WHERE task_name IN ('pii', 'column_descriptions')
)
SELECT *,
    CASE WHEN body[1] = '{' AND json_valid(body) AND NOT regexp_matches(skeleton, ',\s*[]}]|[nN]') THEN body END
        AS document
FROM bodies
