-- levenshtein() counts bytes, so each pair's non-ASCII characters become one-byte stand-ins first.
WITH pairs AS (
    SELECT p.base_id, s.object_id, s.street, p.street AS typed,
           array_to_string(list_distinct(regexp_extract_all(p.street || s.street, '[^[:ascii:]]')), '') AS wide,
           array_to_string([chr(code::INT) FOR code IN range(14, 32)], '') AS narrow
    FROM unmatched_permits p JOIN winning_sites s ON s.house = p.addr_number AND s.community = p.city
    WHERE s.unit_name = ''
), measured AS (
    SELECT *, levenshtein(translate(typed, wide, narrow), translate(street, wide, narrow))::INT AS edit_distance
    FROM pairs
)
SELECT base_id, (row_number() OVER (PARTITION BY base_id ORDER BY edit_distance, object_id DESC))::INT AS suggestion_no,
       object_id, street, edit_distance
FROM measured
WHERE edit_distance <= 2
QUALIFY suggestion_no <= 3
