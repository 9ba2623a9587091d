WITH shifted AS (
    SELECT *, min(y0) OVER (PARTITION BY shape_id) AS base FROM shape_edges
), rings AS (
    SELECT pin, if(ring_no = 1, 1, -1) * abs(sum((x1 - x0) * ((y0 - base) + (y1 - base)) / 2)) AS area
    FROM shifted
    GROUP BY pin, shape_id, polygon_no, ring_no
)
SELECT pin,
       (SELECT count(*) FROM parcel_shape_load s WHERE s.pin = p.pin AND status = 'ok') AS n_shapes,
       area AS union_area,
       (SELECT sum(r.area) FROM rings r WHERE r.pin = p.pin) AS summed_area
FROM parcel_regions p
