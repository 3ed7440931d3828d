-- uses: plays
WITH calendar AS (
    SELECT unnest(generate_series(min(folder_date), max(folder_date), INTERVAL 1 DAY))::DATE AS as_of
    FROM playback_events
), seen AS (
    SELECT as_of, content_id, user_id, mou, hour_segment,
        CASE WHEN content_id IS NOT NULL AND first_value(mou) OVER best_first IS NOT NULL
            THEN first_value(selectedAudioLanguage) OVER best_first END AS selectedAudioLanguage
    FROM plays JOIN calendar ON isodow(as_of) = 7 AND folder_date BETWEEN as_of - 27 AND as_of
    WINDOW best_first AS (PARTITION BY as_of, user_id, content_id ORDER BY mou DESC NULLS LAST, event_order)
), by_hour AS (
    SELECT as_of, content_id, user_id, selectedAudioLanguage, hour_segment, sum(mou) AS mou, count(*) AS n
    FROM seen GROUP BY ALL
)
SELECT as_of, content_id, user_id, selectedAudioLanguage, coalesce(sum(mou), 0) AS mou,
    sum(n)::DOUBLE AS streams, first(hour_segment ORDER BY n DESC, hour_segment) AS hour_segment
FROM by_hour GROUP BY ALL
