-- uses: split_lines
SELECT bucket_name, object_key, fields AS header FROM split_lines WHERE line_no = 1 AND fields IS NOT NULL
