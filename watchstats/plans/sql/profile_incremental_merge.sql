-- uses: viewing_profile
SELECT p.*, first_day, last_day
FROM viewing_profile p
JOIN (SELECT content_id, user_id, min(folder_date) AS first_day, max(folder_date) AS last_day FROM plays GROUP BY ALL) d
    ON d.user_id = p.user_id AND d.content_id IS NOT DISTINCT FROM p.content_id
