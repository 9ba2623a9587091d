SELECT *,
       left(house, 50) || concat('-', '-' || nullif(trim(unit, ' '), ''), '-' || nullif(trim(pre_dir, ' '), ''))
           || street || concat('-', '-' || nullif(trim(suffix_dir, ' '), ''))
           || left(community, 50) || left(zip, 50) AS lookup_key,
       coalesce(x <> 0 AND abs(x) < 2e9 AND abs(y) < 2e9, false) AS usable,
       coalesce(trim(unit, ' '), '') AS unit_name
FROM address_site
