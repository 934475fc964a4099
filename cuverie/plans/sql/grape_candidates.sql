WITH folded AS (
    SELECT
        id,
        translate(
            replace(replace(replace(strip_accents(lower(COLUMNS(['name', 'variants']))),
                'œ', 'oe'), 'æ', 'ae'), 'ß', 'ss'),
            '_-.', '  ')
    FROM business_grape
    WHERE verified
), entries AS (
    SELECT id, variants, regexp_replace(name, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g') AS grape
    FROM folded
    QUALIFY id = max(id) OVER (PARTITION BY grape)
), pieces AS (
    SELECT id, grape, unnest(list_prepend(grape, string_split(coalesce(variants, ''), ','))) AS piece FROM entries
)
SELECT DISTINCT
    grape,
    regexp_replace(piece, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g') AS candidate,
    candidate <> grape AS is_variant,
    id AS entry_id
FROM pieces
WHERE grape <> '' AND candidate <> ''
