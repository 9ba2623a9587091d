SELECT if(grouping(town) = 0, 'city', 'all') AS grain,
       coalesce(town, '') AS city,
       count(*) AS n_pending,
       count(*) FILTER (x <> 0 AND source = 'address') AS n_address,
       count(*) FILTER (x <> 0 AND source = 'parcel') AS n_parcel,
       count(*) FILTER (rejected) AS n_rejected,
       count(*) FILTER (x = 0) AS n_unmatched,
       (n_address + n_parcel) / nullif(n_pending, 0) AS saved_share
FROM resolved_locations JOIN (SELECT base_id, coalesce(city, '') AS town FROM base_permit) USING (base_id)
GROUP BY ROLLUP (town)
