SELECT base_id, if(b.address_x <> 0, 'address', 'parcel') AS old_source, l.source AS new_source,
       l.x AS new_x, l.y AS new_y, sqrt((l.x - b.x) ** 2 + (l.y - b.y) ** 2) AS distance
FROM base_permit b ANTI JOIN stale_permits USING (base_id) JOIN located_addresses l USING (base_id)
WHERE l.edit_id IS NULL AND trim(b.parcel_no, ' ') <> '' AND b.x <> 0 AND abs(b.x) < 2e9 AND abs(b.y) < 2e9
  AND l.x <> 0 AND distance > 10
