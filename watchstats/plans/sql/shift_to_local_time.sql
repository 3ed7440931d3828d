-- uses: typed_events
SELECT event_order, local_time FROM typed_events
