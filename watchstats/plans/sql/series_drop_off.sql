-- uses: plays, latest_entries
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT content_id, series_id, episode_no, dense_rank() OVER (PARTITION BY series_id ORDER BY episode_no) AS step
    FROM latest_entries WHERE series_id IS NOT NULL AND episode_no IS NOT NULL
), played AS MATERIALIZED (
    SELECT user_id, series_id, step, row_number() OVER (ORDER BY local_time, event_order) AS moment
    FROM plays JOIN steps USING (content_id)
), journeys AS (
    SELECT user_id, series_id, step, min(moment) AS moment FROM played WHERE step = 1 GROUP BY ALL
    UNION ALL
    SELECT user_id, series_id, played.step, min(played.moment)
    FROM journeys JOIN played USING (user_id, series_id)
    WHERE played.step = journeys.step + 1 AND played.moment > journeys.moment
    GROUP BY ALL
), funnel AS (
    SELECT series_id, episode_no, coalesce(viewers, 0) AS viewers, coalesce(reached, 0) AS reached
    FROM (SELECT DISTINCT series_id, episode_no, step FROM steps)
    LEFT JOIN (SELECT series_id, step, count(DISTINCT user_id) AS viewers FROM played GROUP BY ALL)
        USING (series_id, step)
    LEFT JOIN (SELECT series_id, step, count(*) AS reached FROM journeys GROUP BY ALL) USING (series_id, step)
)
SELECT *, reached / nullif(lag(reached) OVER (PARTITION BY series_id ORDER BY episode_no), 0) AS continuation
FROM funnel
