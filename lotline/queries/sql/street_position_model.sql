WITH slopes AS (
    SELECT side,
           median((b.x - a.x) / (b.number - a.number)) AS slope_x,
           median((b.y - a.y) / (b.number - a.number)) AS slope_y
    FROM street_anchors a JOIN street_anchors b USING (side)
    WHERE a.number < b.number
    GROUP BY side
    HAVING len(list_distinct(list(a.number) || list(b.number))) >= 5
)
SELECT object_id,
       count(*) OVER whole_side AS n_anchors,
       median(x - slope_x * number) OVER whole_side + slope_x * number AS fitted_x,
       median(y - slope_y * number) OVER whole_side + slope_y * number AS fitted_y,
       sqrt((x - fitted_x) ** 2 + (y - fitted_y) ** 2) > 200 AS stray
FROM street_anchors JOIN slopes USING (side)
WINDOW whole_side AS (PARTITION BY side)
