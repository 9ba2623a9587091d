SELECT *
FROM keyed_sites
WHERE lookup_key IS NOT NULL AND x IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lookup_key ORDER BY object_id DESC) = 1
