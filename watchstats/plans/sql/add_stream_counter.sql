SELECT event_order, userid AS user_id, content_id, 1::DOUBLE AS streams FROM playback_events
