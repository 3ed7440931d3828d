-- uses: typed_events, extract_audio_language
SELECT *
FROM typed_events JOIN extract_audio_language USING (event_order)
WHERE user_id IS NOT NULL AND content_type IS NOT NULL AND local_time IS NOT NULL
