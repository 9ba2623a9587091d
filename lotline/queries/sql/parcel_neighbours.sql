WITH edges AS (
    SELECT DISTINCT pin, list_sort([[x0, y0], [x1, y1]]) AS ends FROM shape_edges
)
SELECT a.pin AS pin_a, b.pin AS pin_b, count(*) AS n_edges, sum(list_distance(ends[1], ends[2])) AS shared_length
FROM edges a JOIN edges b USING (ends)
WHERE a.pin < b.pin
GROUP BY a.pin, b.pin
