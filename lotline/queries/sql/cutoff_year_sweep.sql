SELECT cutoff_year::INT AS cutoff_year,
       count(o.base_id) AS n_open,
       count(p.base_id) AS n_pending,
       count(DISTINCT p.lookup_key) AS n_addresses,
       count(DISTINCT p.parcel_no) AS n_parcels
FROM range(2010, 2025) AS years(cutoff_year)
LEFT JOIN (FROM open_projects SEMI JOIN base_permit USING (base_id)) o ON year(o.issued_at) > cutoff_year
LEFT JOIN (FROM keyed_permits SEMI JOIN stale_permits USING (base_id)) p ON p.base_id = o.base_id
GROUP BY cutoff_year
