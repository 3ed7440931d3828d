-- uses: viewer_languages
SELECT user_id, count(*) AS plays, coalesce(sum(mou), 0) AS mou, count(DISTINCT content_id) AS titles, top_language,
    first(hour_segment ORDER BY hour_plays DESC, hour_segment) AS hour_segment,
    min(folder_date) AS first_day, max(folder_date) AS last_day, count(DISTINCT folder_date)::INT AS active_days
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, hour_segment) AS hour_plays FROM plays)
LEFT JOIN viewer_languages USING (user_id)
GROUP BY ALL
