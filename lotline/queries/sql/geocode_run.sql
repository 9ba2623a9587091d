SELECT * FROM base_permit ANTI JOIN geocode_change_set USING (base_id)
UNION ALL
SELECT b.* REPLACE (c.x AS x, c.y AS y, c.address_x AS address_x, c.address_y AS address_y,
                    c.parcel_x AS parcel_x, c.parcel_y AS parcel_y, c.parcel_no AS geocoded_parcel,
                    c.lookup_key AS geocoded_address, TIMESTAMP '2025-01-01 07:10:00' AS geocoded_at)
FROM base_permit b JOIN geocode_change_set c USING (base_id)
