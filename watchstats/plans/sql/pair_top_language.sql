SELECT user_id, content_id, selectedaudiolanguage AS selectedAudioLanguage, mou, event_order
FROM typed_plays
WHERE NOT isnan(mou)
QUALIFY row_number() OVER (PARTITION BY user_id, content_id ORDER BY mou DESC, event_order) = 1
