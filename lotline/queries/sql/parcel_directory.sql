SELECT * FROM parcel_centroids ORDER BY pin
