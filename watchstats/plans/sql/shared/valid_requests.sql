SELECT *
FROM run_requests
WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND content_type IN ('movie', 'tvepisode', 'vod', 'all')
