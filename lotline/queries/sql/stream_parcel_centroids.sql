SELECT pin, x, y, n_shapes FROM parcel_centroids JOIN parcel_union_areas USING (pin)
