-- uses: plays
SELECT user_id, content_id, mou, streams, hour_segment, selectedAudioLanguage FROM plays
