-- uses: plays
WITH active AS (
    SELECT DISTINCT user_id, folder_date AS day, min(folder_date) OVER (PARTITION BY user_id) AS first_day FROM plays
)
SELECT folder_date,
    count(DISTINCT user_id) FILTER (day = folder_date) AS viewers_1d,
    count(DISTINCT user_id) FILTER (day > folder_date - 7) AS viewers_7d,
    count(DISTINCT user_id) AS viewers_28d,
    count(DISTINCT user_id) FILTER (first_day = folder_date) AS new_viewers
FROM (SELECT DISTINCT folder_date FROM plays) JOIN active ON day BETWEEN folder_date - 27 AND folder_date
GROUP BY ALL
