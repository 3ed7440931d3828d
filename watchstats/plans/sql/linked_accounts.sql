WITH RECURSIVE sightings AS (
    SELECT DISTINCT userid, trackingid FROM playback_events WHERE userid IS NOT NULL
), links AS (
    SELECT DISTINCT a.userid AS near, b.userid AS far FROM sightings a JOIN sightings b USING (trackingid)
), reached(origin, user_id) AS (
    -- Only an account without a smaller neighbour can be the smallest of its group.
    SELECT userid, userid FROM sightings WHERE userid NOT IN (SELECT near FROM links WHERE far < near)
    UNION
    SELECT origin, far FROM reached JOIN links ON near = user_id AND far > origin
)
SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_accounts
FROM reached GROUP BY user_id
