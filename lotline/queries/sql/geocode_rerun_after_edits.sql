WITH edited AS (
    SELECT base_id, e.edit_id, e.parcel_no, r.* EXCLUDE (base_id)
    FROM latest_addresses e LEFT JOIN geocode_database_update r USING (base_id)
), saved AS (
    SELECT l.base_id, l.parcel_no, l.x, l.y, l.address_x, l.address_y, l.parcel_x, l.parcel_y,
           l.parcel_no AS geocoded_parcel, l.lookup_key, TIMESTAMP '2025-05-01 07:10:00' AS geocoded_at
    FROM edited e JOIN located_addresses l ON l.base_id = e.base_id AND l.edit_id IS NOT DISTINCT FROM e.edit_id
    WHERE l.x <> 0 AND trim(l.parcel_no, ' ') <> ''
      AND l.base_id IN (SELECT base_id FROM open_projects WHERE year(issued_at) > 2014)
      AND (e.geocoded_at IS NULL
           OR [l.parcel_no, l.lookup_key] IS DISTINCT FROM [e.geocoded_parcel, e.geocoded_address])
)
SELECT * EXCLUDE (edit_id) FROM edited ANTI JOIN saved USING (base_id)
UNION ALL
SELECT * FROM saved
