-- uses: split_lines, select_log_files
WITH lines AS (
    SELECT * FROM split_lines JOIN select_log_files USING (folder, file_name) WHERE place > 1
), lost AS (
    SELECT * FROM lines ANTI JOIN (FROM lines WHERE status = 'selected') USING (file_name, line)
    WHERE status = 'replaced'
)
SELECT day AS folder_date,
    EXISTS (FROM select_log_files f WHERE f.folder_date = day) AS folder_present,
    (SELECT count(*) FROM select_log_files f WHERE f.folder_date = day AND status = 'selected') AS files_read,
    (SELECT count(*) FROM select_log_files f WHERE f.folder_date = day AND status = 'replaced') AS files_replaced,
    (SELECT count(*) FROM lines l WHERE l.folder_date = day AND status = 'selected') AS lines_read,
    (SELECT count(*) FROM lines l WHERE l.folder_date = day AND status = 'replaced') AS lines_replaced,
    (SELECT count(*) FROM lost l WHERE l.folder_date = day) AS lines_lost
FROM (SELECT unnest(generate_series(DATE '2025-03-30', DATE '2025-04-10', INTERVAL 1 DAY))::DATE AS day)
