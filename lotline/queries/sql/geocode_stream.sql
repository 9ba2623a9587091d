SELECT * EXCLUDE (addr_number, pre_dir, street, post_dir, city, zip, parcel_no)
FROM (SELECT * FROM geocode_run SEMI JOIN permit_edit USING (base_id)
      UNION ALL
      SELECT * FROM base_permit ANTI JOIN permit_edit USING (base_id))
