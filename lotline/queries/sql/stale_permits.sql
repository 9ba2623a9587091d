SELECT base_id,
       lookup_key,
       geocoded_at IS NULL AS never_geocoded,
       parcel_no <> coalesce(geocoded_parcel, '') AS parcel_changed,
       lookup_key <> coalesce(geocoded_address, '') AS address_changed
FROM keyed_permits
WHERE trim(parcel_no, ' ') <> '' AND (never_geocoded OR parcel_changed OR address_changed)
