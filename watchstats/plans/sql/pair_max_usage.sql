SELECT event_order, user_id, content_id, mou, selectedaudiolanguage AS selectedAudioLanguage,
    max(mou) FILTER (NOT isnan(mou)) OVER (PARTITION BY user_id, content_id) AS max_mou
FROM typed_plays
