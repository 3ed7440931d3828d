-- uses: plays
SELECT event_order, folder_date, user_id, content_id, content_type, mou, streams, local_time, hour_segment,
    selectedAudioLanguage
FROM plays
