SELECT * FROM title_catalogue
WHERE content_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY content_id ORDER BY entry_id DESC) = 1
