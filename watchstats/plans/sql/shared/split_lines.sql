-- Each line with content, with its `fields`, its `place` among those lines and the `header` of its file.
WITH bare AS (
    SELECT *, regexp_replace(
        CASE WHEN line_no = min(line_no) OVER (PARTITION BY folder, file_name) AND starts_with(line, chr(65279))
            THEN line[2:] ELSE line END,
        '\r$', ''
    ) AS content
    FROM log_lines
    WHERE line IS NOT NULL
), split AS (
    SELECT folder, file_name, line_no, line, [
        CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(content || chr(9), '("(?:[^"]|"")*"|[^\t]*)\t', 1)
    ] AS fields
    FROM bare
    WHERE regexp_matches(content, '[^ \t]')
)
SELECT *, row_number() OVER in_file AS place, first_value(fields) OVER in_file AS header
FROM split
WINDOW in_file AS (PARTITION BY folder, file_name ORDER BY line_no)
