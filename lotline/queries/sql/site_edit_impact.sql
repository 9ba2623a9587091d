SELECT base_id, lookup_key,
       CASE WHEN b.object_id IS NULL THEN 'gained' WHEN a.object_id IS NULL THEN 'lost' ELSE 'moved' END AS effect,
       b.x AS old_x, b.y AS old_y, a.x AS new_x, a.y AS new_y
FROM permit_address_keys
LEFT JOIN address_points b USING (lookup_key)
LEFT JOIN stream_address_points a USING (lookup_key)
WHERE a.x IS DISTINCT FROM b.x OR a.y IS DISTINCT FROM b.y
