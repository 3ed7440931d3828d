-- uses: plays
WITH weekly AS (
    SELECT date_trunc('week', folder_date)::DATE AS week_start, content_id, count(DISTINCT user_id) AS viewers
    FROM plays WHERE content_id IS NOT NULL GROUP BY ALL
), gains AS (
    SELECT w.*, coalesce(b.viewers, 0) AS previous_viewers, w.viewers - previous_viewers AS gain
    FROM weekly w LEFT JOIN weekly b ON b.content_id = w.content_id AND b.week_start = w.week_start - 7
)
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, content_id)::INT AS place,
    content_id, viewers, previous_viewers, gain
FROM gains WHERE gain > 0 AND week_start > (SELECT min(week_start) FROM weekly)
QUALIFY place <= 10
