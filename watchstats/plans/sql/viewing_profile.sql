-- uses: labelled_plays
WITH by_hour AS (
    SELECT content_id, user_id, selectedAudioLanguage, hour_segment, sum(mou) AS mou, count(*) AS n
    FROM labelled_plays GROUP BY ALL
)
SELECT content_id, user_id, selectedAudioLanguage, coalesce(sum(mou), 0) AS mou, sum(n)::DOUBLE AS streams,
    first(hour_segment ORDER BY n DESC, hour_segment) AS hour_segment
FROM by_hour GROUP BY ALL
