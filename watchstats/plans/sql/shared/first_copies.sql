SELECT * EXCLUDE (event_order, folder_date), min(event_order) AS event_order, count(*) - 1 AS resent
FROM playback_events GROUP BY ALL
