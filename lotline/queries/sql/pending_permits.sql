SELECT base_id, parcel_no, lookup_key
FROM keyed_permits SEMI JOIN stale_permits USING (base_id) SEMI JOIN open_permits USING (base_id)
