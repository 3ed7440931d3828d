WITH objects AS (
    -- The bag up to the brace that closes it.
    SELECT event_order, regexp_extract(additionalproperties, replace(
        '^\s*\{(?:FLAT|\{(?:FLAT|\{FLAT*\})*\})*\}', 'FLAT', $$(?:'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|[^'"{}])$$
    )) AS bag
    FROM playback_events
), double_quoted AS (
    SELECT event_order, array_to_string([
        CASE WHEN starts_with(token, $$'$$)
            THEN '"' || regexp_replace(replace(token[2:-2], $$\'$$, $$'$$), '\\?"', '\\"', 'g') || '"' ELSE token END
        FOR token IN regexp_extract_all(bag, $$'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|[^'"]+$$)
    ], '') AS bag
    FROM objects
), well_formed AS (
    -- DuckDB itself tolerates trailing commas, nan and infinity.
    SELECT event_order, CASE
        WHEN json_valid(bag)
            AND NOT regexp_matches(regexp_replace(bag, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[}\]]|nan|inf')
        THEN bag ELSE '{}' END AS bag
    FROM double_quoted
)
SELECT event_order, coalesce(
    list_reverse(json_extract_string(bag, '$.*'))[
        list_position(list_reverse(json_keys(bag)), 'selectedAudioLanguage')
    ],
    ''
) AS selectedAudioLanguage
FROM well_formed
