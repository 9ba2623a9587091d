SELECT base_id, edit_id, parcel_no, lookup_key, x, y, source, rejected
FROM located_addresses SEMI JOIN latest_addresses USING (edit_id)
