-- uses: plays, first_copies
SELECT e.folder_date, count(*) AS raw_rows, count(p.event_order) AS plays,
    count(*) FILTER (p.event_order IS NULL) AS dropped_rows,
    count(*) FILTER (f.event_order IS NULL) AS resent_rows,
    count(p.event_order) FILTER (p.mou IS NULL) AS without_usage,
    count(p.event_order) FILTER (p.content_id IS NULL) AS without_title,
    count(p.event_order) FILTER (coalesce(p.selectedAudioLanguage, '') = '') AS without_language,
    coalesce(sum(p.mou), 0) AS mou
FROM playback_events e LEFT JOIN plays p USING (event_order) LEFT JOIN first_copies f USING (event_order)
GROUP BY ALL
