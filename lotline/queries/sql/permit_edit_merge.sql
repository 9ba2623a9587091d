SELECT base_id, e.addr_number, e.pre_dir, e.street, e.post_dir, e.city, e.zip, e.parcel_no,
       b.* EXCLUDE (base_id, addr_number, pre_dir, street, post_dir, city, zip, parcel_no), e.edit_id
FROM latest_addresses e LEFT JOIN base_permit b USING (base_id)
