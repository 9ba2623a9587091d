-- Each parcel is cut into vertical slabs at all corners and crossings. The gap above an edge is
-- covered if some polygon has an odd number of edges below it.
WITH origins AS (
    SELECT pin, min(x0) AS ox, min(y0) AS oy FROM shape_edges GROUP BY pin
), lines AS (
    SELECT pin, shape_id, polygon_no, ring_no, point_no,
           least(x0, x1) - ox AS west, greatest(x0, x1) - ox AS east,
           (y1 - y0) / (x1 - x0) AS slope, x0 - ox AS px, y0 - oy AS py
    FROM shape_edges JOIN origins USING (pin)
    WHERE x0 <> x1
), cuts AS (
    SELECT pin, unnest([west, east]) AS cut FROM lines
    UNION
    SELECT pin, a.px + (b.py + b.slope * (a.px - b.px) - a.py) / (a.slope - b.slope) AS cut
    FROM lines a JOIN lines b USING (pin)
    WHERE a.slope < b.slope AND cut > greatest(a.west, b.west) AND cut < least(a.east, b.east)
), slabs AS (
    SELECT pin, cut AS l, lead(cut) OVER (PARTITION BY pin ORDER BY cut) AS r FROM cuts
), stacked AS (
    SELECT pin, shape_id, polygon_no, l, r, py + slope * (l - px) AS u, py + slope * (r - px) AS v,
           row_number() OVER (PARTITION BY pin, l ORDER BY u + v, shape_id, polygon_no, ring_no, point_no) AS level
    FROM slabs JOIN lines USING (pin)
    WHERE west <= l AND r <= east
), signed AS (
    SELECT *, 2 * (row_number() OVER (PARTITION BY shape_id, polygon_no, l ORDER BY level) % 2) - 1 AS step
    FROM stacked
), gaps AS (
    SELECT pin, l, r, u, v, lead(u) OVER upward AS p, lead(v) OVER upward AS q
    FROM signed
    WINDOW upward AS (PARTITION BY pin, l ORDER BY level)
    QUALIFY sum(step) OVER upward > 0
)
SELECT pin,
       sum((r - l) * (p - u + q - v) / 2) AS area,
       ox + sum((r - l) * ((p - u) * (2 * l + r) + (q - v) * (l + 2 * r)) / 6) / area AS x,
       oy + sum((r - l) * (p * p + p * q + q * q - u * u - u * v - v * v) / 6) / area AS y
FROM gaps JOIN origins USING (pin)
GROUP BY pin, ox, oy
HAVING area > 1e-6
