SELECT object_id, lookup_key FROM keyed_sites
