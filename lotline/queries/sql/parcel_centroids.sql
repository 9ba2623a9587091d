SELECT pin, round(x, 6) AS x, round(y, 6) AS y FROM parcel_regions
