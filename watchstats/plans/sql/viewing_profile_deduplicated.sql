-- uses: first_copies AS playback_events, viewing_profile
SELECT p.*, r.resent_plays
FROM viewing_profile p
JOIN (SELECT content_id, user_id, sum(resent)::BIGINT AS resent_plays FROM plays GROUP BY ALL) r
    ON r.user_id = p.user_id AND r.content_id IS NOT DISTINCT FROM p.content_id
