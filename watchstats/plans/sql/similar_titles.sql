-- uses: plays
WITH watched AS (
    SELECT user_id, content_id, count(*) OVER (PARTITION BY content_id) AS audience
    FROM plays WHERE content_id IS NOT NULL GROUP BY user_id, content_id
), candidates AS (
    SELECT a.content_id, b.content_id AS similar_content_id, a.audience, b.audience AS similar_audience,
        count(*) AS shared_viewers
    FROM watched a JOIN watched b ON a.user_id = b.user_id AND a.content_id <> b.content_id
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT content_id,
    row_number() OVER (
        PARTITION BY content_id ORDER BY shared_viewers * shared_viewers / similar_audience DESC, similar_content_id
    )::INT AS place,
    similar_content_id, shared_viewers, shared_viewers / sqrt(audience * similar_audience) AS score
FROM candidates
QUALIFY place <= 10
