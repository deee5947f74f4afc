-- uses: pii_outcomes
WITH lists AS (
    SELECT subject_qn, arg_max(member.value, member.id) AS entries
    FROM pii_outcomes, json_each(classifications -> '$[0]') AS member
    WHERE member.key = 'columns'
    GROUP BY ALL
), entries AS (
    SELECT subject_qn, generate_subscripts(entries -> '$[*]', 1)::INT AS entry_no, unnest(entries -> '$[*]') AS entry
    FROM lists
), members AS (
    SELECT subject_qn, entry_no,
        arg_max(member.value, member.id) FILTER (member.key = 'column_name') AS name,
        arg_max(member.value, member.id) FILTER (member.key = 'pi_classification_type') AS kind,
        arg_max(member.value, member.id) FILTER (member.key = 'has_pii') AS flag
    FROM entries, json_each(entry) AS member
    GROUP BY ALL
)
SELECT subject_qn, entry_no,
    CASE WHEN json_type(name) = 'VARCHAR' THEN name ->> '$' END AS column_name,
    CASE WHEN json_type(kind) = 'VARCHAR' THEN kind ->> '$' END AS pii_type,
    coalesce(column_name IS NOT NULL AND pii_type <> 'not_pii' AND flag::VARCHAR = 'true', false) AS counts_as_pii
FROM entries LEFT JOIN members USING (subject_qn, entry_no)
