-- uses: pair_top_language
SELECT p.event_order, user_id, content_id, p.selectedaudiolanguage AS own_language,
    t.event_order IS NOT NULL AS matched, t.selectedAudioLanguage
FROM typed_plays p LEFT JOIN pair_top_language t USING (user_id, content_id)
