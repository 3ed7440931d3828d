-- uses: plays, valid_requests
WITH seen AS (
    SELECT request_id, content_id, user_id, mou, hour_segment, r.content_type IN ('all', p.content_type) AS is_asked,
        CASE WHEN content_id IS NOT NULL AND first_value(mou) OVER best_first IS NOT NULL
            THEN first_value(selectedAudioLanguage) OVER best_first END AS selectedAudioLanguage
    FROM plays p JOIN valid_requests r ON folder_date BETWEEN start_date AND end_date
    WINDOW best_first AS (PARTITION BY request_id, user_id, content_id ORDER BY mou DESC NULLS LAST, event_order)
), by_hour AS (
    SELECT request_id, content_id, user_id, selectedAudioLanguage, hour_segment, sum(mou) AS mou, count(*) AS n
    FROM seen WHERE is_asked GROUP BY ALL
)
SELECT request_id, content_id, user_id, selectedAudioLanguage, coalesce(sum(mou), 0) AS mou,
    sum(n)::DOUBLE AS streams, first(hour_segment ORDER BY n DESC, hour_segment) AS hour_segment
FROM by_hour GROUP BY ALL
