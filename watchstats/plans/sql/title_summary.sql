-- uses: title_languages
WITH peaks AS (
    SELECT content_id, first(hour_segment ORDER BY n DESC, hour_segment) AS peak
    FROM (SELECT content_id, hour_segment, count(*) AS n FROM plays GROUP BY ALL) GROUP BY ALL
)
SELECT content_id, count(*) AS viewers, count(*) FILTER (streams > 1) AS repeat_viewers, sum(streams)::BIGINT AS plays,
    sum(mou) AS mou, median(mou) AS median_viewer_mou, top_language, peak AS hour_segment
FROM viewing_profile JOIN peaks USING (content_id) LEFT JOIN title_languages USING (content_id)
GROUP BY ALL
