-- uses: plays
WITH gaps AS (
    SELECT *,
        local_time > lag(local_time) OVER (PARTITION BY user_id ORDER BY local_time) + INTERVAL 30 MINUTE AS is_gap
    FROM plays
), numbered AS (
    SELECT *, count(*) FILTER (is_gap) OVER (PARTITION BY user_id ORDER BY local_time) AS session_no FROM gaps
)
SELECT user_id, min(local_time) AS session_start, max(local_time) AS session_end, count(*) AS plays,
    count(DISTINCT content_id) AS titles, coalesce(sum(mou), 0) AS mou,
    first(selectedAudioLanguage ORDER BY mou DESC, event_order) FILTER (mou IS NOT NULL) AS selectedAudioLanguage
FROM numbered GROUP BY user_id, session_no
