WITH counted AS (
    SELECT field_name, content, count(event_order) AS n
    FROM (
        -- The added row holds no event, and only makes every field appear.
        SELECT * EXCLUDE (folder_date) FROM playback_events UNION ALL BY NAME SELECT NULL::BIGINT AS event_order
    ) UNPIVOT INCLUDE NULLS (content FOR field_name IN (COLUMNS(* EXCLUDE (event_order))))
    GROUP BY ALL
)
SELECT field_name, (sum(n) FILTER (content IS NULL))::BIGINT AS null_rows, count(content) AS distinct_values,
    max(length(content))::INT AS max_length,
    first(content ORDER BY n DESC, content) FILTER (content IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (content IS NOT NULL), 0) AS top_rows
FROM counted GROUP BY ALL
