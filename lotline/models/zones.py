"""Cluster permit locations into compact work zones for inspectors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.geometry.neighbourhoods import POINT_COLUMNS, aggregate_by_location

# Target number of locations per partition of the training data.
PLACES_PER_PARTITION = 100_000
# Centres have converged once moving them to their zones' means would cut the cost by less than this fraction.
CONVERGENCE_TOLERANCE = 0.005

Centre = tuple[float, float]


def assign_work_zones(points: DataFrame, n_zones: int = 12, seed: int = 0) -> DataFrame:
    """Cluster `located_points` into `n_zones` zones with k-means and return `base_id, zone_no, centre_x, centre_y`.

    No zone is empty. There are fewer zones only if there are fewer than `n_zones` distinct points.
    """
    locations = aggregate_by_location(points)
    n_locations = locations.count()
    if n_locations <= n_zones:
        centres = [(location.x, location.y) for location in locations.head(n_zones)]
    else:
        centres = _refine_centres(
            locations, _k_means(locations, n_locations, n_zones, seed), n_zones
        )
    return _with_zone(points, centres or [(0.0, 0.0)]).select(
        "base_id", "zone_no", "centre_x", "centre_y"
    )


def _k_means(
    locations: DataFrame, n_locations: int, n_zones: int, seed: int
) -> list[Centre]:
    """Fit weighted k-means and return the cluster centres.

    Initialization samples rows by position, so the input is partitioned and sorted by value to be deterministic.
    """
    ordered = locations.repartition(
        n_locations // PLACES_PER_PARTITION + 2, *POINT_COLUMNS
    ).sortWithinPartitions(*POINT_COLUMNS)
    vectors = VectorAssembler(inputCols=POINT_COLUMNS, outputCol="features").transform(
        ordered
    )
    model = KMeans(
        k=n_zones, weightCol="weight", seed=seed, initSteps=3, maxIter=10
    ).fit(vectors)
    return [_round_centre(x, y) for x, y in model.clusterCenters()]


def _refine_centres(
    locations: DataFrame, centres: list[Centre], n_zones: int
) -> list[Centre]:
    """Iterate until the centres converge and no cluster is empty, neither of which `KMeans` guarantees.

    The centre of an empty cluster is replaced by the location farthest from its assigned centre.
    """
    while True:
        zones = (
            _with_zone(locations, centres)
            .groupBy("centre_x", "centre_y")
            .agg(
                F.expr("sum(weight) AS weight"),
                F.expr("sum(weight * gap * gap) AS cost"),
                F.expr("sum(weight * (x - centre_x)) / sum(weight) AS shift_x"),
                F.expr("sum(weight * (y - centre_y)) / sum(weight) AS shift_y"),
                F.expr("max(struct(gap, x, y)) AS farthest"),
            )
            .collect()
        )
        if len(zones) < n_zones:
            farthest = max(zone.farthest for zone in zones)
            centres = [
                (farthest.x, farthest.y),
                *((zone.centre_x, zone.centre_y) for zone in zones),
            ]
            continue
        means = [
            _round_centre(zone.centre_x + zone.shift_x, zone.centre_y + zone.shift_y)
            for zone in zones
        ]
        cost_reduction = sum(
            zone.weight * (zone.shift_x**2 + zone.shift_y**2) for zone in zones
        )
        noise_floor = 1e-11 * sum(zone.weight for zone in zones)
        if cost_reduction <= max(
            CONVERGENCE_TOLERANCE * sum(zone.cost for zone in zones), noise_floor
        ):
            return centres
        centres = means


def _round_centre(x: float, y: float) -> Centre:
    """Round a centre to six decimals so that floating-point summation order does not affect it."""
    return round(float(x), 6), round(float(y), 6)


def _with_zone(points: DataFrame, centres: list[Centre]) -> DataFrame:
    """Add `zone_no`, `centre_x` and `centre_y` of the nearest centre, and the distance to it as `gap`."""
    candidates = ", ".join(
        f"struct(hypot(x - ({x}D), y - ({y}D)) AS gap, {zone_no} AS zone_no, {x}D AS centre_x, {y}D AS centre_y)"
        for zone_no, (x, y) in enumerate(sorted(centres), start=1)
    )
    return points.selectExpr("*", f"array_min(array({candidates})) AS zone").select(
        *points.columns, "zone.*"
    )
