-- uses: split_lines
SELECT folder, file_name, line_no, CASE WHEN len(fields) < len(header) THEN 'short' ELSE 'long' END AS fault,
    len(header)::INT AS expected_fields, len(fields)::INT AS found_fields, line
FROM split_lines WHERE len(fields) <> len(header)
