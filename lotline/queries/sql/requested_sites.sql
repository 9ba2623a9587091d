SELECT object_id, lookup_key, x, y FROM keyed_sites SEMI JOIN pending_permits USING (lookup_key)
