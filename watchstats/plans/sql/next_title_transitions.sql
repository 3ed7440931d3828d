-- uses: plays
WITH steps AS (
    SELECT *, lag(content_id) OVER in_order AS from_content_id, lag(local_time) OVER in_order AS from_time
    FROM plays WHERE content_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY local_time, event_order)
)
SELECT from_content_id, content_id AS to_content_id, count(*) AS moves, count(DISTINCT user_id) AS viewers,
    count(*) / sum(count(*)) OVER (PARTITION BY from_content_id) AS probability
FROM steps WHERE from_content_id <> content_id AND local_time <= from_time + INTERVAL 30 MINUTE
GROUP BY from_content_id, content_id
