"""An independent reference implementation for geometry tests, backed by the JTS library that ships with Spark."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import SparkSession


class GeometryOracle:
    def __init__(self, spark: SparkSession):
        self._reader = getattr(spark._jvm, "org.locationtech.jts.io.WKTReader")()

    def read(self, wkt: str):
        return self._reader.read(wkt)

    def point(self, x: float, y: float):
        return self.read(f"POINT ({x!r} {y!r})")

    def union(self, wkts: Iterable[str]):
        """Return the union of all polygons with positive area in the given WKT geometries."""
        polygons = [
            geom.getGeometryN(i)
            for geom in map(self.read, wkts)
            for i in range(geom.getNumGeometries())
        ]
        nondegenerate = (polygon for polygon in polygons if polygon.getArea() > 0)
        return reduce(
            lambda acc, polygon: acc.union(polygon),
            nondegenerate,
            self.read("POLYGON EMPTY"),
        )

    @staticmethod
    def mismatch(a, b) -> float:
        """Return the area of the symmetric difference of two geometries."""
        return a.symDifference(b).getArea()
