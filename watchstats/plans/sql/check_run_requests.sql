-- uses: valid_requests
WITH sizes AS (
    SELECT request_id, greatest(end_date - start_date + 1, 0)::INT AS days_asked,
        count(DISTINCT folder_date)::INT AS days_found, count(folder_date) AS raw_rows
    FROM valid_requests LEFT JOIN playback_events ON folder_date BETWEEN start_date AND end_date
    GROUP BY ALL
)
SELECT request_id, CASE
    WHEN coalesce(content_type, '') NOT IN ('movie', 'tvepisode', 'vod', 'all') THEN 'invalid_type'
    WHEN start_date IS NULL OR end_date IS NULL THEN 'missing_date'
    WHEN raw_rows = 0 THEN 'empty'
    ELSE 'ok' END AS status,
    days_asked, days_found, raw_rows
FROM run_requests LEFT JOIN sizes USING (request_id)
