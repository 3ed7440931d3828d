-- uses: viewing_profile_by_type
SELECT content_type, selectedAudioLanguage,
    row_number() OVER (
        PARTITION BY content_type, selectedAudioLanguage ORDER BY count(*) DESC, sum(streams) DESC, content_id
    )::INT AS place,
    content_id, count(*) AS viewers, sum(streams)::BIGINT AS plays, sum(mou) AS mou
FROM viewing_profile_by_type WHERE selectedAudioLanguage <> ''
GROUP BY content_type, selectedAudioLanguage, content_id
QUALIFY place <= 10
