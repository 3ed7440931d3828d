-- uses: plays
SELECT folder_date, (folder_date - utc_time::DATE)::INT AS lag_days, count(*) AS plays,
    count(DISTINCT user_id) AS viewers, count(*) / sum(count(*)) OVER (PARTITION BY folder_date) AS day_share
FROM plays GROUP BY folder_date, lag_days
