-- uses: plays
SELECT * REPLACE (
    CASE WHEN content_id IS NOT NULL AND first_value(mou) OVER best_first IS NOT NULL
        THEN first_value(selectedAudioLanguage) OVER best_first END AS selectedAudioLanguage
)
FROM plays
WINDOW best_first AS (PARTITION BY user_id, content_id ORDER BY mou DESC NULLS LAST, event_order)
