-- uses: plays
SELECT event_order, user_id, content_type, hour_segment FROM plays
