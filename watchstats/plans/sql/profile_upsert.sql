-- uses: plays
WITH seen AS (
    SELECT is_new, content_id, user_id, mou, hour_segment,
        CASE WHEN content_id IS NOT NULL AND first_value(mou) OVER best_first IS NOT NULL
            THEN first_value(selectedAudioLanguage) OVER best_first END AS selectedAudioLanguage
    FROM (SELECT *, folder_date >= DATE '2025-03-03' AS is_new FROM plays)
    WINDOW best_first AS (PARTITION BY is_new, user_id, content_id ORDER BY mou DESC NULLS LAST, event_order)
), by_hour AS (
    SELECT is_new, content_id, user_id, selectedAudioLanguage, hour_segment, sum(mou) AS mou, count(*) AS n
    FROM seen GROUP BY ALL
), profiles AS (
    SELECT is_new, content_id, user_id, selectedAudioLanguage, coalesce(sum(mou), 0) AS mou,
        sum(n)::DOUBLE AS streams, first(hour_segment ORDER BY n DESC, hour_segment) AS hour_segment
    FROM by_hour GROUP BY ALL
)
SELECT * EXCLUDE (is_new),
    CASE WHEN row_number() OVER old_first = 2 THEN 'updated' WHEN is_new THEN 'inserted' ELSE 'kept' END AS outcome,
    lag(selectedAudioLanguage) OVER old_first AS previous_language
FROM profiles
WINDOW old_first AS (PARTITION BY content_id, user_id ORDER BY is_new)
QUALIFY lead(is_new) OVER old_first IS NULL
