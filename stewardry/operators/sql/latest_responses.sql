SELECT *
FROM model_responses
QUALIFY row_number() OVER (PARTITION BY task_name, subject_qn ORDER BY responded_at DESC, response_id DESC) = 1
