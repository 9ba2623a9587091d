-- Decimal arithmetic keeps a corner that was written exactly on an edge from seeming to cross it.
WITH edges AS (
    SELECT shape_id, pin, polygon_no, [ring_no, point_no] AS edge, COLUMNS('^[xy][01]$')::DECIMAL(18, 6)
    FROM shape_edges
), straddling AS (
    SELECT shape_id, p.pin, polygon_no, list_sort([p.edge, q.edge]) AS pair
    FROM edges p JOIN edges q USING (shape_id, polygon_no)
    WHERE sign((p.x1 - p.x0)::DECIMAL(19, 6) * (q.y0 - p.y0) - (p.y1 - p.y0)::DECIMAL(19, 6) * (q.x0 - p.x0))
        * sign((p.x1 - p.x0)::DECIMAL(19, 6) * (q.y1 - p.y0) - (p.y1 - p.y0)::DECIMAL(19, 6) * (q.x1 - p.x0)) < 0
), mutual AS (
    SELECT shape_id, pin FROM straddling GROUP BY shape_id, pin, polygon_no, pair HAVING count(*) = 2
)
SELECT shape_id, pin, count(*) AS n_crossings FROM mutual GROUP BY shape_id, pin
