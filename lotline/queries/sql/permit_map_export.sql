SELECT base_id, floor(x / 100000)::INT AS tile_x, floor(y / 100000)::INT AS tile_y, x, y, parcel_no, geocoded_address
FROM geocode_run SEMI JOIN open_permits USING (base_id)
WHERE x <> 0 AND abs(x) < 2e9 AND abs(y) < 2e9
