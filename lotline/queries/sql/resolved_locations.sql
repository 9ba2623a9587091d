SELECT base_id, parcel_no, lookup_key, x, y, address_x, address_y, parcel_x, parcel_y, source, rejected
FROM located_addresses SEMI JOIN pending_permits USING (base_id)
WHERE edit_id IS NULL
