-- uses: labelled_plays
SELECT grouping(content_type, selectedAudioLanguage, device)::INT AS rolled_up,
    content_type, selectedAudioLanguage, device,
    count(*) AS plays, count(DISTINCT user_id) AS viewers, coalesce(sum(mou), 0) AS mou
FROM labelled_plays GROUP BY CUBE (content_type, selectedAudioLanguage, device) HAVING count(*) > 0
