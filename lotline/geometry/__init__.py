"""DataFrame transformations for parcel polygons and map points."""
