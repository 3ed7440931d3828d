-- uses: viewing_sessions
WITH spans AS (
    SELECT session_start AS opens, session_end + INTERVAL 30 MINUTE AS closes FROM viewing_sessions
), by_hour AS (
    SELECT *, unnest(range(date_trunc('hour', opens), closes, INTERVAL 1 HOUR)) AS hour_start FROM spans
), clipped AS MATERIALIZED (
    SELECT hour_start, greatest(opens, hour_start) AS opens, least(closes, hour_start + INTERVAL 1 HOUR) AS closes
    FROM by_hour
), openings AS (
    SELECT hour_start, instant, count(*) AS n
    FROM (SELECT DISTINCT hour_start, opens AS instant FROM clipped) JOIN clipped USING (hour_start)
    WHERE opens <= instant AND instant < closes
    GROUP BY ALL
), peaks AS (
    SELECT hour_start, max(n) AS peak_sessions, first(instant ORDER BY n DESC, instant) AS peak_time
    FROM openings GROUP BY ALL
)
SELECT hour_start, count(*) AS sessions, peak_sessions, peak_time,
    sum(epoch_us(closes) - epoch_us(opens))::DOUBLE / 3600e6 AS mean_sessions
FROM clipped JOIN peaks USING (hour_start) GROUP BY ALL
