-- uses: pair_top_language
SELECT p.event_order, user_id, content_id, p.mou, t.selectedAudioLanguage
FROM typed_plays p LEFT JOIN pair_top_language t USING (user_id, content_id)
