-- The points of every shape whose brackets and commas are in order.
WITH compact AS (
    SELECT shape_id, pin, regexp_replace(upper(wkt), '^\s+|\s*([(),])\s*', '\1', 'g') AS text
    FROM parcel_shape
), outlined AS (
    SELECT *, regexp_replace(text, '[+-]?(\d+\.?\d*|\.\d+)(E[+-]?\d+)?', 'n', 'g') AS skeleton
    FROM compact
), bodies AS (
    SELECT shape_id, pin, string_split(regexp_extract(text, '\(+(.*[^)])', 1, 's'), ')),((') AS parts
    FROM outlined
    WHERE regexp_full_match(regexp_replace(skeleton, '\(n\s+n(,n\s+n)*\)', 'r', 'g'),
                            'POLYGON\(r(,r)*\)|MULTIPOLYGON\(\(r(,r)*\)(,\(r(,r)*\))*\)')
), polygons AS (
    SELECT shape_id, pin, generate_subscripts(parts, 1) AS polygon_no, string_split(unnest(parts), '),(') AS parts
    FROM bodies
), rings AS (
    SELECT * EXCLUDE (parts), generate_subscripts(parts, 1) AS ring_no, string_split(unnest(parts), ',') AS parts
    FROM polygons
), points AS (
    SELECT * EXCLUDE (parts),
           generate_subscripts(parts, 1) AS point_no,
           regexp_split_to_array(unnest(parts), '\s+') AS xy
    FROM rings
)
SELECT * EXCLUDE (xy), TRY_CAST(xy[1] AS DOUBLE) AS x, TRY_CAST(xy[2] AS DOUBLE) AS y FROM points
