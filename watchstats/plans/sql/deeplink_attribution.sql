-- uses: plays
WITH linked AS (
    SELECT *, last_value(CASE WHEN originmedium IS NOT NULL THEN event_order END IGNORE NULLS) OVER (
        PARTITION BY user_id ORDER BY local_time, event_order
    ) AS link_order
    FROM plays
)
SELECT link.originmedium, link.originsource, link.originname, count(p.originmedium) AS link_plays, count(*) AS plays,
    count(DISTINCT p.user_id) AS viewers, coalesce(sum(p.mou), 0) AS mou
FROM linked p LEFT JOIN plays link
    ON link.event_order = p.link_order AND p.local_time <= link.local_time + INTERVAL 24 HOUR
GROUP BY ALL
