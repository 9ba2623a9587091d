SELECT object_id, x, y, TRY_CAST(house AS INT) AS number,
       [community, street, coalesce(trim(pre_dir, ' '), ''), coalesce(trim(suffix_dir, ' '), ''),
        (number % 2)::VARCHAR] AS side
FROM winning_sites
WHERE unit_name = '' AND usable AND regexp_full_match(house, '[0-9]{1,9}')
