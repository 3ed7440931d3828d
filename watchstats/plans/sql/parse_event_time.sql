-- uses: typed_events
SELECT event_order, ts, utc_time FROM typed_events
