SELECT base_id, s.object_id, c.pin, sqrt((s.x - c.x) ** 2 + (s.y - c.y) ** 2) AS distance,
       EXISTS (FROM sites_in_parcels l WHERE l.object_id = s.object_id AND l.pin = c.pin) AS on_parcel
FROM keyed_permits JOIN winning_sites s USING (lookup_key) JOIN parcel_centroids c ON c.pin = parcel_no
WHERE s.usable
