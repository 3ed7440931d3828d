-- uses: pair_max_usage
SELECT * EXCLUDE (max_mou), count(*) OVER (PARTITION BY user_id, content_id) AS tied_rows
FROM pair_max_usage WHERE mou = max_mou
