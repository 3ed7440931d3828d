-- uses: plays
SELECT tabname, carouselid, TRY_CAST(regexp_extract(contentposition, '^\d{1,9}$') AS INT) AS slot,
    count(*) AS plays, count(DISTINCT user_id) AS viewers, coalesce(sum(mou), 0) AS mou,
    avg(TRY_CAST(regexp_extract(carouselposition, '^\d{1,9}$') AS INT)) AS mean_row,
    count(*) / sum(count(*)) OVER (PARTITION BY tabname, carouselid) AS carousel_share
FROM plays WHERE carouselid IS NOT NULL GROUP BY tabname, carouselid, slot
