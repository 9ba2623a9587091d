SELECT base_id, parcel_no, n_parcels, if(n_parcels = 1, min(pin), NULL) AS pin
FROM (FROM keyed_permits ANTI JOIN parcel_shape ON pin = parcel_no AND trim(parcel_no, ' ') <> '')
JOIN address_points USING (lookup_key)
JOIN sites_in_parcels USING (object_id)
GROUP BY base_id, parcel_no, n_parcels
