SELECT * FROM keyed_permits WHERE lookup_key NOT IN (SELECT lookup_key FROM address_points)
