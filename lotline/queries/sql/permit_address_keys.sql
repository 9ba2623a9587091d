SELECT base_id, lookup_key FROM keyed_permits
