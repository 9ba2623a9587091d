WITH saved AS (
    SELECT base_id, x::DOUBLE AS x, y::DOUBLE AS y, address_x, address_y, parcel_x, parcel_y,
           parcel_no AS geocoded_parcel, lookup_key AS geocoded_address, TIMESTAMP '2025-01-01 07:10:00' AS geocoded_at
    FROM located_addresses
    WHERE edit_id IS NULL AND x <> 0
)
SELECT *, true AS updated FROM saved
UNION ALL
SELECT * EXCLUDE (addr_number, pre_dir, street, post_dir, city, zip, parcel_no), false
FROM base_permit ANTI JOIN saved USING (base_id)
