SELECT lookup_key, object_id, x, y FROM winning_sites
