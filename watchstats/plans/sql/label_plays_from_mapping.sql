-- uses: plays
WITH mapping AS (
    SELECT * FROM plays
    WHERE folder_date < DATE '2025-03-17' AND mou IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, content_id ORDER BY mou DESC, event_order) = 1
)
SELECT p.event_order, user_id, content_id, p.selectedAudioLanguage AS own_language,
    m.event_order IS NOT NULL AS matched, m.selectedAudioLanguage
FROM plays p LEFT JOIN mapping m USING (user_id, content_id)
WHERE p.folder_date >= DATE '2025-03-17'
