SELECT * EXCLUDE (source, rejected) REPLACE (x::DOUBLE AS x, y::DOUBLE AS y) FROM resolved_locations WHERE x <> 0
