SELECT * RENAME (userid AS user_id, value AS mou) FROM playback_events
