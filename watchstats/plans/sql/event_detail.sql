-- uses: labelled_plays
SELECT event_order, user_id, content_id, mou, streams, hour_segment, selectedAudioLanguage FROM labelled_plays
