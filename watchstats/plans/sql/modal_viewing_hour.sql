-- uses: viewing_profile
SELECT content_id, user_id, hour_segment FROM viewing_profile
