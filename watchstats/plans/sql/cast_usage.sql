-- uses: typed_events
SELECT event_order, value, mou FROM typed_events
