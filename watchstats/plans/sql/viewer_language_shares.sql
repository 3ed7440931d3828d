-- uses: viewing_profile
WITH totals AS (
    SELECT user_id, selectedAudioLanguage, count(*) AS titles, sum(streams)::BIGINT AS plays, sum(mou) AS mou
    FROM viewing_profile WHERE selectedAudioLanguage <> '' GROUP BY ALL
)
SELECT *, plays / sum(plays) OVER (PARTITION BY user_id) AS play_share,
    row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, selectedAudioLanguage)::INT AS preference
FROM totals
