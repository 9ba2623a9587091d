WITH rings AS (
    SELECT shape_id, polygon_no, count(*) AS n_points,
           min(x) AS xmin, min(y) AS ymin, max(x) AS xmax, max(y) AS ymax,
           count(*) >= 4 AND arg_min([x, y], point_no) = arg_max([x, y], point_no)
               AND bool_and(coalesce(isfinite(x) AND isfinite(y), false)) AS sound
    FROM shape_points
    GROUP BY shape_id, polygon_no, ring_no
), readable AS (
    SELECT shape_id, max(polygon_no)::INT AS n_polygons, count(*)::INT AS n_rings, sum(n_points)::INT AS n_points,
           min(xmin) AS xmin, min(ymin) AS ymin, max(xmax) AS xmax, max(ymax) AS ymax
    FROM rings
    GROUP BY shape_id
    HAVING bool_and(sound)
)
SELECT shape_id,
       pin,
       CASE WHEN wkt IS NULL THEN 'null'
            WHEN upper(regexp_extract(wkt, '^\s*(\pL*)', 1)) NOT IN ('POLYGON', 'MULTIPOLYGON') THEN 'unsupported'
            WHEN regexp_full_match(upper(wkt), '\s*[A-Z]+\s+EMPTY\s*') THEN 'empty'
            WHEN n_polygons IS NOT NULL THEN 'ok'
            ELSE 'malformed' END AS status,
       readable.* EXCLUDE (shape_id)
FROM parcel_shape LEFT JOIN readable USING (shape_id)
