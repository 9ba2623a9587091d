WITH counted AS (
    SELECT base_id, parcel_no,
           (SELECT count(*) FROM master_permit m WHERE m.base_id = b.base_id) AS n_masters,
           (SELECT count(*) FROM assoc_permit a WHERE a.base_id = b.base_id) AS n_assocs,
           (SELECT max(year(issued_at)) FROM permit_pairs p WHERE p.base_id = b.base_id) AS last_year
    FROM base_permit b
)
SELECT base_id,
       CASE WHEN n_masters + n_assocs = 0 THEN 'no_permits'
            WHEN last_year IS NULL THEN 'not_issued'
            WHEN last_year <= 2014 THEN 'too_old'
            WHEN base_id NOT IN (SELECT base_id FROM open_permits) THEN 'closed'
            WHEN coalesce(trim(parcel_no, ' '), '') = '' THEN 'no_parcel'
            WHEN base_id NOT IN (SELECT base_id FROM stale_permits) THEN 'current'
            ELSE 'pending' END AS reason,
       n_masters,
       n_assocs
FROM counted
