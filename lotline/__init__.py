"""Geocode building permits against address points and parcel polygons with PySpark."""

__version__ = "0.1.0"
