-- uses: typed_events
SELECT event_order, folder_date, userid, content_type, ts, list_filter([
    CASE WHEN userid IS NULL THEN 'no_user' END,
    CASE WHEN content_type IS NULL THEN 'no_content_type' END,
    CASE WHEN ts IS NULL THEN 'no_time' WHEN local_time IS NULL THEN 'bad_time' END
], lambda reason: reason IS NOT NULL) AS reasons
FROM typed_events
WHERE len(reasons) > 0
