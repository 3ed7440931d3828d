-- uses: bag_entries
WITH keys AS (
    SELECT bag, entry.key AS property_key, coalesce(first(entry.value ORDER BY n DESC), '') = '' AS is_blank
    FROM (SELECT bag, unnest(entries) AS entry, generate_subscripts(entries, 1) AS n FROM bag_entries)
    GROUP BY ALL
)
SELECT property_key, count(*) AS bags, count(*) FILTER (is_blank) AS blank_bags, count(DISTINCT userid) AS viewers,
    min(folder_date) AS first_day, max(folder_date) AS last_day
FROM playback_events JOIN keys ON bag = additionalproperties GROUP BY ALL
