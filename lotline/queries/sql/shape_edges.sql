SELECT shape_id, pin, polygon_no, ring_no, point_no,
       x AS x0, y AS y0, lead(x) OVER ring AS x1, lead(y) OVER ring AS y1
FROM shape_points
WHERE shape_id IN (SELECT shape_id FROM parcel_shape_load WHERE status = 'ok')
WINDOW ring AS (PARTITION BY shape_id, polygon_no, ring_no ORDER BY point_no)
QUALIFY x0 <> x1 OR y0 <> y1
