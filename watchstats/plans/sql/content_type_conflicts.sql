-- uses: plays
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY content_id, content_type) AS type_plays,
        count(DISTINCT content_type) OVER (PARTITION BY content_id, user_id) AS viewer_types
    FROM plays WHERE content_id IS NOT NULL
)
SELECT content_id, list_sort(list(DISTINCT content_type)) AS content_types,
    first(content_type ORDER BY type_plays DESC, content_type) AS main_type, count(*) AS plays,
    count(*) - max(type_plays) AS stray_plays, count(DISTINCT user_id) FILTER (viewer_types > 1) AS mixed_viewers
FROM counted GROUP BY content_id HAVING count(DISTINCT content_type) > 1
