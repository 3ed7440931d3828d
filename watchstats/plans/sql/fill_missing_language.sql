-- uses: viewer_languages, title_languages
WITH pair_languages AS (
    SELECT content_id, user_id, first(selectedAudioLanguage ORDER BY mou DESC NULLS LAST, event_order) AS top_language
    FROM plays WHERE selectedAudioLanguage <> '' GROUP BY ALL
)
SELECT content_id, user_id, coalesce(p.top_language, v.top_language, t.top_language) AS filled_language,
    CASE WHEN p.top_language IS NOT NULL THEN 'pair' WHEN v.top_language IS NOT NULL THEN 'viewer'
        WHEN t.top_language IS NOT NULL THEN 'title' ELSE 'none' END AS filled_from
FROM viewing_profile
LEFT JOIN pair_languages p USING (content_id, user_id)
LEFT JOIN viewer_languages v USING (user_id)
LEFT JOIN title_languages t USING (content_id)
WHERE content_id IS NOT NULL AND coalesce(selectedAudioLanguage, '') = ''
