-- uses: clean_events
SELECT * FROM clean_events WHERE content_type = 'movie'
