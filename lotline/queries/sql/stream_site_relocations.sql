WITH relocated AS (
    SELECT afresh.* EXCLUDE (updated)
    FROM geocode_after_map_edits afresh JOIN keyed_permits stored USING (base_id)
    WHERE updated AND stored.geocoded_at IS NOT NULL AND lookup_key = stored.geocoded_address
      AND coalesce(parcel_no, '') = coalesce(stored.geocoded_parcel, '')
      AND greatest(abs(afresh.address_x - coalesce(stored.address_x, 0)),
                   abs(coalesce(afresh.address_y, 0) - coalesce(stored.address_y, 0))) > 0.001
)
SELECT * FROM relocated
UNION ALL
SELECT * EXCLUDE (addr_number, pre_dir, street, post_dir, city, zip, parcel_no)
FROM base_permit ANTI JOIN relocated USING (base_id)
