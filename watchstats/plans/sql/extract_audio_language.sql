-- uses: bag_entries
WITH found AS (
    SELECT event_order, [entry.value FOR entry IN entries IF entry.key = 'selectedAudioLanguage'] AS languages
    FROM playback_events LEFT JOIN bag_entries ON bag = additionalproperties
)
SELECT event_order, CASE WHEN len(languages) > 0 THEN languages[-1] ELSE '' END AS selectedAudioLanguage
FROM found
