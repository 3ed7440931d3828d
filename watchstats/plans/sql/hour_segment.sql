-- uses: typed_events
SELECT event_order, hour_segment FROM typed_events
