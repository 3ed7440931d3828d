-- uses: plays
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY content_id, user_id, hour_segment) AS n FROM plays)
SELECT content_id, user_id, list(hour_segment ORDER BY hour_segment) AS viewing_hours,
    first(hour_segment ORDER BY n DESC, hour_segment) AS hour_segment
FROM counted GROUP BY ALL
