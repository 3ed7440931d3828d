-- uses: viewing_profile
SELECT user_id, first(selectedAudioLanguage ORDER BY n DESC, selectedAudioLanguage) AS top_language
FROM (SELECT user_id, selectedAudioLanguage, count(*) AS n FROM viewing_profile GROUP BY ALL)
WHERE selectedAudioLanguage <> '' GROUP BY ALL
