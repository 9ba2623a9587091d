"""Inverse map projections that convert planar coordinates to longitude and latitude."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class TransverseMercator:
    """A transverse Mercator projection, such as a UTM zone or a north-south state plane zone.

    Angles are in degrees and lengths in metres. The ellipsoid defaults to GRS 80. Conversion uses
    Krüger's series to third order, which is accurate to about a millimetre within a zone.
    """

    origin_longitude: float
    origin_latitude: float
    scale: float
    false_easting: float
    false_northing: float
    metres_per_unit: float = 1.0
    equatorial_radius: float = 6378137.0
    inverse_flattening: float = 298.257222101

    def with_degrees(self, points: DataFrame) -> DataFrame:
        """Add `longitude` and `latitude` computed from `x` and `y`. Both are NULL for points far outside the zone."""
        n = self._third_flattening
        radius = (
            self.scale * self.equatorial_radius / (1 + n) * (1 + n**2 / 4 + n**4 / 64)
        )
        beta_coeffs = {
            2: n / 2 - 2 * n**2 / 3 + 37 * n**3 / 96,
            4: n**2 / 48 + n**3 / 15,
            6: 17 * n**3 / 480,
        }

        def build_series(coeffs: dict[int, float], template: str) -> str:
            return " + ".join(
                f"{coeff}D * {template.format(k=k)}" for k, coeff in coeffs.items()
            )

        lon_offset = "degrees(atan2(sinh(_east), cos(_north)))"
        latitude = f"_conformal + {build_series(_latitude_series_coefficients(n), 'sin({k} * _conformal)')}"
        in_zone = "abs(_eta) < 0.6 AND abs(_xi) < pi() / 2"
        return (
            points.selectExpr(
                "*",
                f"(x * {self.metres_per_unit}D - ({self.false_easting}D)) / {radius}D AS _eta",
                f"(y * {self.metres_per_unit}D - ({self.false_northing}D)) / {radius}D + {self._origin_arc}D AS _xi",
            )
            .selectExpr(
                "*",
                f"_eta - ({build_series(beta_coeffs, 'cos({k} * _xi) * sinh({k} * _eta)')}) AS _east",
                f"_xi - ({build_series(beta_coeffs, 'sin({k} * _xi) * cosh({k} * _eta)')}) AS _north",
            )
            .selectExpr("*", "asin(sin(_north) / cosh(_east)) AS _conformal")
            .selectExpr(
                *points.columns,
                f"IF({in_zone}, pmod({self.origin_longitude}D + {lon_offset} + 180, 360) - 180, NULL) AS longitude",
                f"IF({in_zone}, degrees({latitude}), NULL) AS latitude",
            )
        )

    @property
    def _third_flattening(self) -> float:
        return 1 / (2 * self.inverse_flattening - 1)

    @property
    def _origin_arc(self) -> float:
        """The rectifying latitude of the origin: its meridian arc from the equator, in radians."""
        n = self._third_flattening
        latitude = math.radians(self.origin_latitude)
        coeffs = {2: -3 * n / 2 + 9 * n**3 / 16, 4: 15 * n**2 / 16, 6: -35 * n**3 / 48}
        return latitude + sum(
            coeff * math.sin(k * latitude) for k, coeff in coeffs.items()
        )


@dataclass(frozen=True)
class LambertConic:
    """A Lambert conformal conic projection with two standard parallels, such as an east-west state plane zone.

    Angles are in degrees, the semi-major axis in metres, and the false easting and northing in map units.
    The formulas follow Snyder, "Map Projections: A Working Manual", 1987.
    """

    semi_major_axis: float
    inverse_flattening: float
    parallel_1: float
    parallel_2: float
    origin_latitude: float
    origin_longitude: float
    false_easting: float
    false_northing: float
    metres_per_unit: float = 1.0

    def with_degrees(self, points: DataFrame) -> DataFrame:
        """Add `longitude` and `latitude` computed from `x` and `y`. Both are NULL outside the unrolled cone."""
        cone_constant = self._cone
        n = 1 / (2 * self.inverse_flattening - 1)
        rho_equator = (
            self.semi_major_axis
            / self.metres_per_unit
            * self._parallel_radius(self.parallel_1)
            / cone_constant
        )
        rho_equator *= math.exp(cone_constant * self._isometric(self.parallel_1))
        apex_y = self.false_northing + rho_equator * math.exp(
            -cone_constant * self._isometric(self.origin_latitude)
        )
        east = f"(x - ({self.false_easting}D)) / {rho_equator}D"
        south = f"({apex_y}D - y) / {rho_equator}D"
        lat_correction = " + ".join(
            f"{coeff}D * sin({k} * _conformal)"
            for k, coeff in _latitude_series_coefficients(n).items()
        )
        return points.selectExpr(
            "*",
            f"degrees(atan2({east}, {south}) / {cone_constant}D) AS _turn",
            f"pi() / 2 - 2 * atan(pow(hypot({east}, {south}), {1 / cone_constant}D)) AS _conformal",
        ).selectExpr(
            *points.columns,
            f"IF(abs(_turn) <= 180, pmod({self.origin_longitude}D + _turn + 180, 360) - 180, NULL) AS longitude",
            f"IF(abs(_turn) <= 180, degrees(_conformal + {lat_correction}), NULL) AS latitude",
        )

    @property
    def _cone(self) -> float:
        """The cone constant: the ratio of the projected angle between two meridians to their longitude difference."""
        lat1, lat2 = self.parallel_1, self.parallel_2
        if lat1 == lat2:
            return math.sin(math.radians(lat1))
        log_radius_ratio = math.log(
            self._parallel_radius(lat1) / self._parallel_radius(lat2)
        )
        return log_radius_ratio / (self._isometric(lat2) - self._isometric(lat1))

    @property
    def _eccentricity(self) -> float:
        return math.sqrt(2 * self.inverse_flattening - 1) / self.inverse_flattening

    def _parallel_radius(self, latitude: float) -> float:
        angle = math.radians(latitude)
        return math.cos(angle) / math.sqrt(
            1 - (self._eccentricity * math.sin(angle)) ** 2
        )

    def _isometric(self, latitude: float) -> float:
        angle = math.radians(latitude)
        return math.asinh(math.tan(angle)) - self._eccentricity * math.atanh(
            self._eccentricity * math.sin(angle)
        )


def _latitude_series_coefficients(n: float) -> dict[int, float]:
    """Return the sin(k * latitude) coefficients that convert conformal to geodetic latitude for third flattening n."""
    return {
        2: 2 * n - 2 * n**2 / 3 - 2 * n**3,
        4: 7 * n**2 / 3 - 8 * n**3 / 5,
        6: 56 * n**3 / 15,
    }
