WITH tested AS (
    SELECT s.object_id, e.pin, e.shape_id, e.polygon_no,
           (y0 > y) <> (y1 > y) AND x < x0 + (y - y0) * (x1 - x0) / (y1 - y0) AS crosses_ray,
           least(1, greatest(0, ((x - x0) * (x1 - x0) + (y - y0) * (y1 - y0))
                                / ((x1 - x0) ** 2 + (y1 - y0) ** 2))) AS t,
           sqrt((x - x0 - t * (x1 - x0)) ** 2 + (y - y0 - t * (y1 - y0)) ** 2) AS gap
    FROM keyed_sites s
    JOIN parcel_shape_load b ON x BETWEEN xmin - 1 AND xmax + 1 AND y BETWEEN ymin - 1 AND ymax + 1
    JOIN shape_edges e USING (shape_id)
    WHERE s.usable AND xmin < xmax AND ymin < ymax AND e.pin IN (SELECT pin FROM parcel_centroids)
), hits AS (
    SELECT DISTINCT object_id, pin
    FROM tested
    GROUP BY object_id, pin, shape_id, polygon_no
    HAVING count(*) FILTER (crosses_ray) % 2 = 1 OR min(gap) <= 1e-6
)
SELECT *, count(*) OVER (PARTITION BY object_id) AS n_parcels FROM hits
