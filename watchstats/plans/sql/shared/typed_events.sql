-- Every event with its fields read, before any is dropped.
WITH parts AS (
    SELECT *, regexp_extract(
        trim(ts, ' '),
        '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d)(?:(:[0-5]\d)(\.\d+)?)?'
            || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?$',
        ['day', 'clock', 'seconds', 'fraction', 'sign', 'zone_hours', 'zone_minutes']
    ) AS t
    FROM playback_events
), in_utc AS (
    SELECT * EXCLUDE (t), CASE WHEN t.day >= '0001' THEN
        TRY_CAST(
            t.day || ' ' || coalesce(nullif(t.clock, ''), '00:00') || coalesce(nullif(t.seconds, ''), ':00')
            || t.fraction[:7] AS TIMESTAMP
        ) - to_minutes(
            coalesce(TRY_CAST(t.sign || t.zone_hours AS INT) * 60 + TRY_CAST(t.sign || t.zone_minutes AS INT), 0)
        )
    END AS utc_time
    FROM parts
)
SELECT *,
    userid AS user_id,
    CASE WHEN regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(TRY_CAST(value AS DOUBLE)) THEN TRY_CAST(value AS DOUBLE) END AS mou,
    1::DOUBLE AS streams,
    utc_time + INTERVAL 330 MINUTE AS local_time,
    hour(local_time)::INT AS hour_segment
FROM in_utc
