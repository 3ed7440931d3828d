-- For each distinct bag that is a well-formed dict literal: its top-level string keys with their values, in order.
-- A bag is well-formed if it shrinks to a single value, where 0 stands for a hashable value and 1 for any other.
WITH RECURSIVE shapes(bag, shape) AS (
    SELECT DISTINCT additionalproperties, regexp_replace(regexp_replace(regexp_replace(additionalproperties,
        $$u?('([^'\\]|\\.)*'|"([^"\\]|\\.)*")$$, ' 0 ', 'g'),
        'True|False|None|[+-]?\d+(\.\d*)?([eE][+-]?\d+)?', '0', 'g'),
        '\s', '', 'g')
    FROM playback_events
    WHERE regexp_matches(additionalproperties, '^\s*\{')
    UNION
    SELECT bag, regexp_replace(regexp_replace(shape,
        '\((0,)*0?\)', '0', 'g'),
        '\[([01],)*[01]?\]|\(([01],)*1(,[01])*,?\)|\{(0:[01],)*(0:[01])?\}', '1', 'g')
    FROM shapes
), items AS (
    -- Keys and values alternate in `item`, each as written.
    SELECT bag, regexp_extract_all(trim(bag)[2:-2], replace(replace(
        $$(?:STRING|[\[{(](?:FLAT|[\[{(](?:FLAT|[\[{(]FLAT*[\]})])*[\]})])*[\]})]|[^'"\[\]{}(),:])+$$,
        'FLAT', $$(?:STRING|[^'"\[\]{}()])$$),
        'STRING', $$'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"$$)) AS item
    FROM shapes
    WHERE shape = '1'
), decoded AS (
    SELECT bag, [
        {
            written: written,
            unquoted: CASE WHEN regexp_matches(written, $$^u?['"]$$) THEN json_extract_string(
                '"' || regexp_replace(replace(ltrim(written, 'u')[2:-2], $$\'$$, $$'$$), '\\?"', '\\"', 'g') || '"', '$'
            ) END
        }
        FOR written IN [trim(padded) FOR padded IN item]
    ] AS item
    FROM items
)
SELECT bag, [
    {key: item[n].unquoted, value: coalesce(item[n + 1].unquoted, nullif(item[n + 1].written, 'None'))}
    FOR n IN range(1, len(item), 2) IF item[n].unquoted IS NOT NULL
] AS entries
FROM decoded
