"""DataFrame transformations on permits, addresses and their change feeds."""
