"""Tests for radius searches and clustering against brute-force pairwise comparison."""

import math
import random

import pyarrow as pa
import pytest

from lotline.geometry.neighbourhoods import (
    hotspots,
    located_points,
    nearby_permits,
    nearest_addresses,
)
from lotline.geometry.proximity import MAX_CELL_POINTS, RadiusSearch
from lotline.sources.schemas import BASE_PERMIT
from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_df,
    permit,
    collect_sorted_tuples,
)


def make_scattered_points(seed: int, cluster_size: int) -> list[tuple[float, float]]:
    """Generate a lattice with ties at exactly the radius, sparse outliers, duplicates and two dense clusters."""
    rng = random.Random(seed)
    points = [
        (100.0 * rng.randrange(-12, 12) + 50, 100.0 * rng.randrange(-12, 12))
        for _ in range(250)
    ]
    points += [(rng.uniform(-4000, 4000), rng.uniform(-4000, 4000)) for _ in range(60)]
    for x, y, stddev in ((90, 90, 25), (330, 100, 3)):
        points += [
            (rng.gauss(x, stddev), rng.gauss(y, stddev)) for _ in range(cluster_size)
        ]
    return points + rng.choices(points, k=40)


def make_points_df(spark, points, **columns):
    x, y = zip(*points)
    return spark.createDataFrame(
        pa.table(
            {"x": x, "y": y, **{name: list(values) for name, values in columns.items()}}
        )
    )


@pytest.fixture(
    scope="module", params=[0, MAX_CELL_POINTS + 100], ids=["sparse", "crowded"]
)
def town(request, spark):
    points = make_scattered_points(1, request.param)
    permits = make_df(
        spark,
        BASE_PERMIT,
        [permit(base_id, x=x, y=y) for base_id, (x, y) in enumerate(points)],
    )
    return points, located_points(permits)


def test_radius_search_across_multiple_levels_of_dense_cells(spark):
    points = sorted(set(make_scattered_points(2, 100)))
    query_points = sorted(set(make_scattered_points(3, 20)))
    search = RadiusSearch(make_points_df(spark, points), 300, max_cell_points=8)
    distances_by_query = {
        query: sorted(d for point in points if (d := math.dist(query, point)) <= 300)
        for query in query_points
    }
    weights = (
        search.weights_within(make_points_df(spark, query_points))
        .groupBy("x", "y")
        .sum("weight")
    )
    assert collect_sorted_tuples(weights) == [
        (*query, len(distances))
        for query, distances in distances_by_query.items()
        if distances
    ]
    nearest = (
        search.nearest_candidates(make_points_df(spark, query_points))
        .groupBy("x", "y")
        .min("distance")
    )
    assert_same_rows(
        collect_sorted_tuples(nearest),
        [
            (*query, distances[0])
            for query, distances in distances_by_query.items()
            if distances
        ],
    )


def test_nearby_permits(town):
    points, points_df = town
    expected = []
    for base_id, point in enumerate(points):
        neighbours = [
            (d, i)
            for i, other in enumerate(points)
            if i != base_id and (d := math.dist(point, other)) <= 300
        ]
        expected.append(
            (base_id, len(neighbours), *min(neighbours, default=(None, None))[::-1])
        )
    assert_same_rows(collect_sorted_tuples(nearby_permits(points_df)), expected)


def test_hotspots(town):
    points, points_df = town
    neighbours = [
        {i for i, other in enumerate(points) if math.dist(point, other) <= 200}
        for point in points
    ]
    core_ids = {
        i for i, neighbour_ids in enumerate(neighbours) if len(neighbour_ids) >= 8
    }
    cluster_labels = {}
    for seed_id in sorted(core_ids):
        frontier = {seed_id} - cluster_labels.keys()
        while frontier:
            cluster_labels |= dict.fromkeys(frontier, seed_id)
            frontier = (
                set().union(*(neighbours[i] for i in frontier & core_ids))
                - cluster_labels.keys()
            )
    roles = [
        "core" if i in core_ids else "border" if i in cluster_labels else "noise"
        for i in range(len(points))
    ]
    assert len(set(roles)) == 3 and len(set(cluster_labels.values())) > 2
    assert collect_sorted_tuples(hotspots(points_df)) == [
        (i, role, cluster_labels.get(i)) for i, role in enumerate(roles)
    ]


def test_nearest_addresses(spark, town):
    points, _ = town
    centres = [(x + 50, y) for x, y in make_scattered_points(4, 30)] + [(1e300, 0.0)]
    addresses = make_points_df(
        spark,
        points,
        object_id=range(len(points)),
        lookup_key=map(str, range(len(points))),
    )
    centroids = make_points_df(spark, centres, pin=range(len(centres)))
    actual = collect_by_key(nearest_addresses(centroids, addresses), "pin", "object_id")
    for pin, centre in enumerate(centres):
        distance, negated_id = min(
            (round(math.dist(centre, point), 6), -i) for i, point in enumerate(points)
        )
        assert actual[pin] == (-negated_id if distance <= 500 else None)
