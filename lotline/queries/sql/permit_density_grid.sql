SELECT cell_size, floor(x / cell_size)::BIGINT AS cell_x, floor(y / cell_size)::BIGINT AS cell_y,
       count(*) AS n_permits,
       count(issued_at) AS n_open,
       count(DISTINCT parcel_no) FILTER (trim(parcel_no, ' ') <> '') AS n_parcels
FROM (SELECT *, unnest([500, 4000, 32000]) AS cell_size FROM base_permit) LEFT JOIN open_permits USING (base_id)
WHERE x <> 0 AND abs(x) < 2e9 AND abs(y) < 2e9
GROUP BY ALL
