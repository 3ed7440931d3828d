-- uses: typed_events, bag_entries
SELECT event_order, 'value' AS field_name, folder_date, value AS raw_text
FROM typed_events WHERE value <> '' AND mou IS NULL AND lower(trim(value, ' ')) <> 'nan'
UNION ALL
SELECT event_order, 'ts', folder_date, ts
FROM typed_events WHERE ts <> '' AND local_time IS NULL
UNION ALL
SELECT event_order, 'additionalproperties', folder_date, additionalproperties
FROM typed_events WHERE additionalproperties <> '' AND additionalproperties NOT IN (SELECT bag FROM bag_entries)
