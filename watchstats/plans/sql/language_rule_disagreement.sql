-- uses: plays
WITH measured AS (
    SELECT *, selectedAudioLanguage AS language,
        round(sum(mou) OVER (PARTITION BY user_id, content_id, selectedAudioLanguage), 6) AS total
    FROM plays WHERE content_id IS NOT NULL AND mou IS NOT NULL
)
SELECT user_id, content_id,
    first(language ORDER BY mou DESC, event_order) AS peak_language,
    first(total ORDER BY mou DESC, event_order) AS peak_language_mou,
    first(language ORDER BY total DESC, language NULLS LAST) AS total_language,
    max(total) AS total_language_mou
FROM measured GROUP BY user_id, content_id
HAVING total_language_mou > peak_language_mou
