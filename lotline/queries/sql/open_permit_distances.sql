-- Every open, located permit with all such permits within 300 map units, itself included.
WITH located AS (
    SELECT base_id, x, y
    FROM base_permit SEMI JOIN open_permits USING (base_id)
    WHERE x <> 0 AND abs(x) < 2e9 AND abs(y) < 2e9
)
SELECT a.base_id, b.base_id AS other_id, sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) AS distance
FROM located a JOIN located b ON b.x BETWEEN a.x - 301 AND a.x + 301
WHERE distance <= 300
