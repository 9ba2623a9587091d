SELECT lookup_key,
       count(DISTINCT [house, unit_name, coalesce(trim(pre_dir, ' '), ''), street,
                       coalesce(trim(suffix_dir, ' '), ''), community, zip]) AS n_addresses,
       count(*) AS n_sites,
       any_value(p.object_id) AS winner_id
FROM keyed_sites LEFT JOIN address_points p USING (lookup_key)
WHERE lookup_key IS NOT NULL
GROUP BY lookup_key
HAVING n_addresses > 1
