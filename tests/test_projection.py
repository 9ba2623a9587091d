import pytest

from lotline.functions.projection import LambertConic, TransverseMercator
from lotline.queries.places import compute_permit_longitude_latitude
from tests.support import collect_sorted_tuples

BRITISH_GRID = TransverseMercator(
    -2, 49, 0.9996012717, 400_000, -100_000, 1, 6377563.396, 299.32496
)
UTM_18_ON_CLARKE = TransverseMercator(
    -75, 0, 0.9996, 500_000, 0, 1, 6378206.4, 294.9786982
)
FLORIDA_EAST_FEET = TransverseMercator(
    -81.0, 24 + 20 / 60, 0.999941177, 200000.0, 0.0, 1200 / 3937
)
NORTHERN_CONE = LambertConic(6378206.4, 294.9786982, 33, 45, 23, -96, 0, 0)
SOUTHERN_CONE = LambertConic(6378206.4, 294.9786982, -33, -45, -23, -96, 0, 0)
TEXAS_FEET = LambertConic(
    6378206.4,
    294.9787,
    28 + 23 / 60,
    30 + 17 / 60,
    27 + 50 / 60,
    -99,
    2e6,
    0,
    1200 / 3937,
)


@pytest.mark.parametrize(
    ("projection", "point", "degrees", "precision"),
    [
        pytest.param(
            BRITISH_GRID,
            (577274.99, 69740.50),
            (0.5, 50.5),
            2e-7,
            id="EPSG guidance note 7-2",
        ),
        pytest.param(
            UTM_18_ON_CLARKE,
            (627106.5, 4484124.4),
            (-73.5, 40.5),
            1e-6,
            id="Snyder 1987",
        ),
        pytest.param(
            FLORIDA_EAST_FEET,
            (656166.667, 0),
            (-81, 24 + 1 / 3),
            1e-8,
            id="origin of a zone in feet",
        ),
        pytest.param(
            NORTHERN_CONE,
            (1894410.9, 1564649.5),
            (-75, 35),
            1e-6,
            id="Snyder 1987, conic",
        ),
        pytest.param(
            SOUTHERN_CONE,
            (1894410.9, -1564649.5),
            (-75, -35),
            1e-6,
            id="the same mirrored",
        ),
        pytest.param(
            TEXAS_FEET,
            (2963503.91, 254759.80),
            (-96, 28.5),
            2e-7,
            id="EPSG guidance note 7-2, conic",
        ),
    ],
)
def test_inverse_projection_matches_published_examples(
    spark, projection, point, degrees, precision
):
    points = spark.sql(f"SELECT {point[0]}D AS x, {point[1]}D AS y")
    (actual,) = collect_sorted_tuples(
        projection.with_degrees(points), "longitude", "latitude"
    )
    assert actual == pytest.approx(degrees, rel=0, abs=precision)


def test_points_far_outside_the_zone_get_null_coordinates(spark):
    points = spark.sql("SELECT 1.9e9 AS x, 0D AS y")
    assert collect_sorted_tuples(
        FLORIDA_EAST_FEET.with_degrees(points), "longitude", "latitude"
    ) == [(None, None)]


def test_projection_preserves_west_to_east_order_of_sample_permits(spark, sample_dir):
    rows = collect_sorted_tuples(
        compute_permit_longitude_latitude(spark, sample_dir), "x", "longitude"
    )
    assert (
        all(longitude is not None for _, longitude in rows)
        and rows[0][1] < rows[len(rows) // 2][1] < rows[-1][1]
    )
