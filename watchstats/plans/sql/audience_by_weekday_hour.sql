-- uses: plays
SELECT content_type, isodow(local_time)::INT AS local_weekday, hour_segment, count(*) AS plays,
    count(DISTINCT user_id) AS viewers, coalesce(sum(mou), 0) AS mou,
    count(*) / sum(count(*)) OVER (PARTITION BY content_type) AS type_share
FROM plays GROUP BY content_type, local_weekday, hour_segment
