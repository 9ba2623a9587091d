WITH others AS (
    SELECT lookup_key, w.object_id AS winner_id, s.object_id,
           round(sqrt((s.x - w.x) ** 2 + (s.y - w.y) ** 2), 6) AS distance
    FROM winning_sites w JOIN keyed_sites s USING (lookup_key)
    WHERE w.usable AND s.usable AND s.object_id <> w.object_id
)
SELECT lookup_key, winner_id, count(*) AS n_others, count(*) FILTER (distance > 25) AS n_far,
       first(object_id ORDER BY distance DESC, object_id DESC) AS farthest_id, max(distance) AS max_distance
FROM others
GROUP BY lookup_key, winner_id
HAVING n_far > 0
