SELECT base_id,
       count(*) - 1 AS n_nearby,
       first(other_id ORDER BY distance, other_id) FILTER (other_id <> base_id) AS nearest_id,
       min(distance) FILTER (other_id <> base_id) AS nearest_distance
FROM open_permit_distances
GROUP BY base_id
