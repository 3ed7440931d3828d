-- uses: plays
WITH active AS (
    SELECT DISTINCT user_id, date_trunc('week', folder_date)::DATE AS week FROM plays
), followed AS (
    SELECT user_id, min(week) AS cohort_week,
        unnest(generate_series(0, ((SELECT max(week) FROM active) - min(week)) // 7))::INT AS weeks_later
    FROM active GROUP BY user_id
)
SELECT cohort_week, weeks_later, count(*) AS cohort_viewers, count(week) AS active_viewers,
    count(week) / count(*) AS retention
FROM followed f LEFT JOIN active a ON a.user_id = f.user_id AND week = cohort_week + 7 * weeks_later
GROUP BY ALL
