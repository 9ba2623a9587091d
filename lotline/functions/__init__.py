"""Column expressions for text, addresses, points and polygons."""
