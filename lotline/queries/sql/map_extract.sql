SELECT * FROM database_map_fetch
