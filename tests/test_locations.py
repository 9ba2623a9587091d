import math

import pytest
from pyspark.errors import SparkRuntimeException

from lotline.operators.addresses import address_points
from lotline.operators.eligibility import with_lookup_key
from lotline.operators.locations import (
    apply_changes,
    build_change_set,
    resolve_locations,
)
from lotline.operators.rejects import permit_rejects
from lotline.sources.schemas import ADDRESS_SITE, BASE_PERMIT
from tests.support import RUN_AT, make_df, permit, site, collect_sorted_tuples


def resolve_single_permit(spark, points, centroid):
    """Resolve the location of one permit whose address has sites at `points`, ordered oldest first."""
    sites = make_df(
        spark,
        ADDRESS_SITE,
        [site(object_id, x, y) for object_id, (x, y) in enumerate(points)],
    )
    centroids = make_df(
        spark,
        BASE_PERMIT,
        [permit(1, x=centroid[0], y=centroid[1])] if centroid else [],
    )
    permits = with_lookup_key(make_df(spark, BASE_PERMIT, [permit(1, x=99.0, y=99.0)]))
    return resolve_locations(
        permits,
        address_points(sites),
        centroids.selectExpr("parcel_no AS pin", "x", "y"),
    )


@pytest.mark.parametrize(
    ("points", "centroid", "location", "is_saved"),
    [
        pytest.param(
            [(10, 20), (30, 40)],
            (7, 8),
            (30, 40, "address"),
            True,
            id="newest site wins",
        ),
        pytest.param(
            [(10, 20), (None, 40)],
            None,
            (10, 20, "address"),
            True,
            id="site without x yields",
        ),
        pytest.param(
            [(10, 20), (0, 40)],
            (7, 8),
            (7, 8, "parcel"),
            True,
            id="site at x = 0 wins, then falls back",
        ),
        pytest.param(
            [], (7.5, 8.5), (8, 8, "parcel"), True, id="centroid ties go to even"
        ),
        pytest.param(
            [(2.5, 3.5)], None, (2, 4, "address"), True, id="address ties go to even"
        ),
        pytest.param(
            [(-2.5, 0)],
            (7, 8),
            (-2, 0, "address"),
            True,
            id="negative x and zero y are places",
        ),
        pytest.param(
            [(0.4, 9)],
            (7, 8),
            (0, 9, "address"),
            False,
            id="x near 0 blocks the parcel",
        ),
        pytest.param([], None, (0, 0, "none"), False, id="no match"),
    ],
)
def test_resolve_locations(spark, points, centroid, location, is_saved):
    resolved = resolve_single_permit(spark, points, centroid)
    assert collect_sorted_tuples(
        resolved, "x", "y", "source", "parcel_x", "parcel_y"
    ) == [(*location, *(centroid or (0, 0)))]
    assert build_change_set(resolved).count() == is_saved


@pytest.mark.parametrize(
    ("point", "reason"),
    [
        ((10, None), "missing_y"),
        ((3e9, 1), "out_of_range"),
        ((1, 2**31 - 0.5), "out_of_range"),
        ((math.nan, 1), "out_of_range"),
    ],
)
def test_invalid_coordinates_are_rejected_without_fallback(spark, point, reason):
    resolved = resolve_single_permit(spark, [point], (7, 8))
    assert collect_sorted_tuples(resolved, "x", "y", "rejected") == [(None, None, True)]
    assert collect_sorted_tuples(permit_rejects(resolved)) == [
        ("base_permit", "1", reason)
    ]


def test_duplicate_changes_for_one_permit_raise_error(spark):
    changes = build_change_set(resolve_single_permit(spark, [(10, 20)], None))
    with pytest.raises(
        SparkRuntimeException, match="more than one change for permit 1"
    ):
        apply_changes(
            make_df(spark, BASE_PERMIT, [permit(1)]), changes.union(changes), RUN_AT
        ).collect()
