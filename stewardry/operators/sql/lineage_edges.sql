SELECT DISTINCT type_name, input, output
FROM lineage_processes, unnest(input_qns) AS inputs(input), unnest(output_qns) AS outputs(output)
WHERE status = 'ACTIVE' AND input IS NOT NULL AND output IS NOT NULL
