WITH RECURSIVE near AS (
    SELECT base_id, other_id FROM open_permit_distances WHERE distance <= 200
), roles AS (
    SELECT base_id, count(*) >= 8 AS is_core FROM near GROUP BY base_id
), near_core AS (
    SELECT near.* FROM near JOIN roles ON roles.base_id = other_id WHERE is_core
), reached(other_id, origin) AS (
    SELECT base_id, base_id FROM near_core GROUP BY base_id HAVING min(other_id) = base_id
    UNION
    SELECT near_core.other_id, origin FROM reached JOIN near_core ON near_core.base_id = reached.other_id
)
SELECT base_id,
       CASE WHEN is_core THEN 'core' WHEN count(origin) > 0 THEN 'border' ELSE 'noise' END AS point_role,
       min(origin) AS hotspot_id
FROM roles LEFT JOIN near_core USING (base_id) LEFT JOIN reached USING (other_id)
GROUP BY base_id, is_core
