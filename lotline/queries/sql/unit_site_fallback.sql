WITH units AS (
    SELECT left(house, 50) || concat('-', '-' || nullif(trim(pre_dir, ' '), ''))
               || street || concat('-', '-' || nullif(trim(suffix_dir, ' '), ''))
               || left(community, 50) || left(zip, 50) AS building,
           x, y
    FROM keyed_sites
    WHERE unit_name <> '' AND usable
    QUALIFY row_number() OVER (PARTITION BY building, unit_name ORDER BY object_id DESC) = 1
)
SELECT base_id, count(*) AS n_units, avg(u.x) AS x, avg(u.y) AS y
FROM unmatched_permits JOIN units u ON building = lookup_key
GROUP BY base_id
