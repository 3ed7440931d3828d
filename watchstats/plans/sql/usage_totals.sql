-- uses: viewing_profile
SELECT * EXCLUDE (hour_segment) FROM viewing_profile
