WITH files AS (
    SELECT DISTINCT folder, file_name,
        try_strptime(regexp_extract(folder, '^temp_(\d{8})_00001$', 1), '%Y%m%d')::DATE AS folder_date
    FROM log_lines
)
SELECT *, CASE
    WHEN folder_date IS NULL THEN 'wrong_folder'
    WHEN folder_date NOT BETWEEN DATE '2025-03-30' AND DATE '2025-04-10' THEN 'out_of_range'
    WHEN NOT (starts_with(file_name, 'events_') AND ends_with(file_name, '.csv')) THEN 'wrong_name'
    WHEN EXISTS (
        FROM files later
        WHERE later.file_name = f.file_name AND later.folder_date BETWEEN f.folder_date + 1 AND DATE '2025-04-10'
    ) THEN 'replaced'
    ELSE 'selected' END AS status
FROM files f
