SELECT left(house, 50) || concat('-', '-' || nullif(trim(unit, ' '), ''), '-' || nullif(trim(pre_dir, ' '), ''))
           || street || concat('-', '-' || nullif(trim(suffix_dir, ' '), ''))
           || left(community, 50) || left(zip, 50) AS lookup_key,
       object_id, x, y
FROM site_edit_merge
WHERE lookup_key IS NOT NULL AND x IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lookup_key ORDER BY object_id DESC) = 1
