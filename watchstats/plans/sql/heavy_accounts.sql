-- uses: plays
WITH spans AS (
    SELECT *, count(*) OVER (
        PARTITION BY user_id ORDER BY epoch_us(local_time) RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING
    ) AS next_hour_plays
    FROM plays
), accounts AS (
    SELECT user_id, count(*) AS plays, count(*) / sum(count(*)) OVER () AS play_share,
        count(DISTINCT content_id) AS titles, count(DISTINCT trackingid) AS installations,
        max(next_hour_plays) AS busiest_hour_plays
    FROM spans GROUP BY user_id
)
SELECT * FROM accounts WHERE plays > 5 * (SELECT median(plays) FROM accounts)
