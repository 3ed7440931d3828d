-- uses: plays
WITH steps AS (
    SELECT *, selectedAudioLanguage AS to_language,
        lag(selectedAudioLanguage) OVER (PARTITION BY user_id, content_id ORDER BY local_time, event_order)
            AS from_language
    FROM plays WHERE content_id IS NOT NULL AND selectedAudioLanguage <> ''
)
SELECT from_language, to_language, count(*) AS switches, count(DISTINCT user_id) AS viewers,
    count(DISTINCT content_id) AS titles
FROM steps WHERE from_language <> to_language GROUP BY ALL
