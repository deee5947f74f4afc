-- uses: json_responses
WITH members AS (
    SELECT subject_qn, arg_max(member.value, member.id) AS classifications
    FROM json_responses, json_each(document) AS member
    WHERE task_name = 'pii' AND member.key = 'classifications'
    GROUP BY ALL
)
SELECT subject_qn, response_id, classifications,
    CASE
        WHEN body = '' THEN 'no_json'
        WHEN document IS NULL THEN 'failed'
        WHEN json_array_length(classifications) > 0 THEN 'parsed'
        ELSE 'empty'
    END AS outcome
FROM json_responses LEFT JOIN members USING (subject_qn)
WHERE task_name = 'pii'
