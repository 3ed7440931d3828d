-- uses: plays
WITH daily AS (
    SELECT d.user_id, d.content_id, d.folder_date,
        first(p.selectedAudioLanguage ORDER BY p.mou DESC, p.event_order) AS language
    FROM (SELECT DISTINCT user_id, content_id, folder_date FROM plays WHERE content_id IS NOT NULL) d
    LEFT JOIN (SELECT * FROM plays WHERE mou IS NOT NULL) p
        ON p.user_id = d.user_id AND p.content_id = d.content_id AND p.folder_date <= d.folder_date
    GROUP BY ALL
), changes AS (
    SELECT * FROM daily
    WINDOW by_day AS (PARTITION BY user_id, content_id ORDER BY folder_date)
    QUALIFY row_number() OVER by_day = 1 OR language IS DISTINCT FROM lag(language) OVER by_day
)
SELECT user_id, content_id, folder_date AS valid_from,
    lead(folder_date) OVER (PARTITION BY user_id, content_id ORDER BY folder_date) AS valid_to,
    language AS selectedAudioLanguage
FROM changes
