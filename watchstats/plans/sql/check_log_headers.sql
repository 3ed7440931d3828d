-- uses: split_lines
WITH files AS (
    SELECT folder, file_name, any_value(header) AS header, count(*) FILTER (place > 1) AS data_lines,
        -- The standard header, in file order.
        ['userid', 'projectid', 'content_id', 'content_type', 'originmedium', 'originname', 'originsource',
         'trackingid', 'carouselid', 'device', 'value', 'ts', 'additionalproperties', 'tabname', 'carouselposition',
         'contentposition', 'Updated_Type'] AS standard
    FROM (SELECT DISTINCT folder, file_name FROM log_lines) LEFT JOIN split_lines USING (folder, file_name)
    GROUP BY folder, file_name
)
SELECT folder, file_name,
    CASE WHEN header IS NULL THEN 'empty' WHEN header = standard THEN 'standard'
        WHEN list_sort(header) = list_sort(standard) THEN 'reordered' ELSE 'different' END AS layout,
    [name FOR name IN standard IF NOT list_contains(header, name)] AS missing_columns,
    coalesce([name FOR name IN header IF name <> '' AND NOT list_contains(standard, name)], []) AS extra_columns,
    data_lines
FROM files
