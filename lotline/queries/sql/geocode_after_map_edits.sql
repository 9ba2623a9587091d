WITH matched AS (
    SELECT base_id, parcel_no, lookup_key,
           coalesce(new_x, 0) AS address_x, if(new_x IS NULL, 0, new_y) AS address_y,
           coalesce(c.x, 0) AS parcel_x, coalesce(c.y, 0) AS parcel_y,
           CASE WHEN new_x <> 0 THEN [new_x, new_y] WHEN c.x <> 0 THEN [c.x, c.y] ELSE [0, 0] END AS chosen,
           [TRY_CAST(round_even(value, 0) AS INT) FOR value IN chosen IF abs(value) < 1e10] AS whole
    FROM site_edit_impact JOIN base_permit USING (base_id) LEFT JOIN parcel_centroids c ON c.pin = parcel_no
), saved AS (
    SELECT base_id, whole[1]::DOUBLE AS x, whole[2]::DOUBLE AS y, address_x, address_y, parcel_x, parcel_y,
           parcel_no AS geocoded_parcel, lookup_key AS geocoded_address, TIMESTAMP '2025-05-01 07:10:00' AS geocoded_at
    FROM matched
    WHERE list_count(whole) = 2 AND whole[1] <> 0
)
SELECT *, true AS updated FROM saved
UNION ALL
SELECT * EXCLUDE (addr_number, pre_dir, street, post_dir, city, zip, parcel_no), false
FROM base_permit ANTI JOIN saved USING (base_id)
