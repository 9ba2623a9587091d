SELECT base_id, b.city, r.parcel_no, r.lookup_key,
       CASE WHEN NOT EXISTS (FROM site_address_keys s WHERE s.lookup_key = r.lookup_key) THEN 'no_site'
            WHEN a.x IS NULL THEN 'no_point'
            WHEN a.x = 0 THEN 'zero_point'
            ELSE 'bad_point' END AS address_state,
       CASE WHEN NOT EXISTS (FROM parcel_shape WHERE pin = r.parcel_no) THEN 'no_parcel'
            WHEN NOT EXISTS (FROM parcel_centroids WHERE pin = r.parcel_no) THEN 'no_area'
            ELSE 'has_centroid' END AS parcel_state
FROM resolved_locations r
ANTI JOIN geocode_change_set USING (base_id)
JOIN base_permit b USING (base_id)
LEFT JOIN address_points a ON a.lookup_key = r.lookup_key
