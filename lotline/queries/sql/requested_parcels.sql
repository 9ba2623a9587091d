SELECT parcel_no, count(*) AS n_permits, (SELECT count(*) FROM parcel_shape WHERE pin = parcel_no) AS n_shapes
FROM pending_permits
GROUP BY parcel_no
