-- uses: viewing_profile, latest_entries
WITH title_genres AS (
    SELECT DISTINCT * FROM (SELECT content_id, unnest(genres) AS genre FROM latest_entries) WHERE genre IS NOT NULL
), parts AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, content_id) AS genres
    FROM viewing_profile LEFT JOIN title_genres USING (content_id)
), tastes AS (
    SELECT user_id, genre, count(DISTINCT content_id) AS titles,
        sum(streams / genres) AS plays, sum(mou / genres) AS mou
    FROM parts GROUP BY ALL
), shares AS (
    SELECT *, plays / sum(plays) OVER (PARTITION BY user_id) AS play_share FROM tastes
)
SELECT *, play_share / (sum(plays) OVER (PARTITION BY genre) / sum(plays) OVER ()) AS lift FROM shares
