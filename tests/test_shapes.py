"""Tests for parsing, validating, simplifying and repairing shapes. The invalid WKT strings are synthetic."""

import math
import random
import re
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest

from lotline.geometry.adjacency import parcel_blocks
from lotline.geometry.centroids import parcel_centroids
from lotline.geometry.crossings import find_self_intersecting_shapes
from lotline.geometry.ground import build_parcel_footprints
from lotline.geometry.repair import repair_layers, repair_shapes
from lotline.geometry.shapes import load_polygons, parse_shapes
from lotline.geometry.simplify import simplify_shapes, simplify_ring
from lotline.plans.loads import load_parcel_shapes
from lotline.plans.outputs import Outputs
from lotline.queries import parcels
from lotline.sources.schemas import PARCEL_SHAPE, PARCEL_TRACING
from lotline.sources.tables import read_table
from tests.support import (
    box_ring_wkt,
    collect_by_key,
    make_df,
    polygon_wkt,
    collect_dicts,
    ring_wkt,
    make_shape_rows,
    collect_sorted_tuples,
)

SQUARE = box_ring_wkt(0, 0, 4, 4)
STATUS_BY_WKT = {
    None: "null",
    "": "unsupported",
    "POINT (1 2)": "unsupported",
    "POLYGONS ((0 0, 1 0, 1 1, 0 0))": "unsupported",
    f"SRID=1;POLYGON ({SQUARE})": "unsupported",
    " multipolygon\n empty ": "empty",
    "POLYGON EMPTY ()": "malformed",
    "POLYGON": "malformed",
    "\tPolygon((0 0,1e0\r\n-0,+1. .1E1,0.0 0))\n": "ok",
    f"MULTIPOLYGON (({SQUARE}, {SQUARE}), ({SQUARE}))": "ok",
    f"MULTIPOLYGON ({SQUARE})": "malformed",
    f"POLYGON (({SQUARE}))": "malformed",
    f"POLYGON ({SQUARE}) x": "malformed",
    f"POLYGON ({SQUARE}": "malformed",
    f"POLYGON ({SQUARE}, (1 1, 2 1, 2 2, 1 2))": "malformed",
    "POLYGON ((0 0, 1 0, 0 0))": "malformed",
    "POLYGON ((0 0, 1e999 0, 1 1, 0 0))": "malformed",
    "POLYGON ((0 0, NaN 0, 1 1, 0 0))": "malformed",
    "POLYGON ((0 0, 1d 0, 1 1, 0 0))": "malformed",
    "POLYGON Z ((0 0 0, 1 0 0, 1 1 0, 0 0 0))": "malformed",
}


def make_shapes_df(spark, wkts_by_pin):
    return make_df(spark, PARCEL_SHAPE, make_shape_rows(wkts_by_pin))


def parse_wkt_rings(wkt: str) -> list[list[complex]]:
    return [
        [complex(*map(float, p.split())) for p in ring_text.split(",")]
        for ring_text in re.findall(r"\(([^()]+)\)", wkt)
    ]


def test_load_classifies_wkt_by_status(spark, tmp_path):
    report = load_parcel_shapes(
        make_shapes_df(spark, {"P": list(STATUS_BY_WKT)}), str(tmp_path)
    )
    assert (
        dict(
            zip(
                STATUS_BY_WKT,
                (
                    status
                    for _, status in collect_sorted_tuples(report, "shape_id", "status")
                ),
            )
        )
        == STATUS_BY_WKT
    )
    valid_shapes = report.filter("status = 'ok'")
    assert collect_sorted_tuples(
        valid_shapes, "n_polygons", "n_rings", "n_points", "ymax"
    ) == [(1, 1, 4, 1), (2, 3, 15, 4)]
    outputs = Outputs(spark, str(tmp_path))
    expected_quarantine = {
        wkt: status
        for wkt, status in STATUS_BY_WKT.items()
        if status in ("unsupported", "malformed")
    }
    assert (
        collect_by_key(outputs.keyed("shape_quarantine").read(), "wkt", "reason")
        == expected_quarantine
    )
    assert outputs.table("parcel_geometry").read().count() == 2


def test_very_long_wkt_is_fully_parsed(spark):
    circle = ring_wkt(
        *(
            (1000 * math.cos(a), 1000 * math.sin(a))
            for a in np.linspace(0, math.tau, 50_000, endpoint=False)
        )
    )
    polygons = load_polygons(
        make_shapes_df(spark, {"P": [polygon_wkt(circle), polygon_wkt(circle)[:-1]]})
    )
    assert collect_sorted_tuples(polygons, "status", "n_points") == [
        ("malformed", None),
        ("ok", 50_001),
    ]


def test_self_intersection_counts_match_exact_brute_force(spark):
    def compute_orientation(a, b, c) -> Fraction:
        return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])

    def edges_cross(p, q) -> bool:
        return (
            compute_orientation(*p, q[0]) * compute_orientation(*p, q[1]) < 0
            and compute_orientation(*q, p[0]) * compute_orientation(*q, p[1]) < 0
        )

    lattice = [
        (500_000 + Fraction(x, 10), 2_000_000 + Fraction(y, 10))
        for x in range(9)
        for y in range(9)
    ]
    rng = random.Random(1)
    wkts_by_pin = {}
    expected = {}
    for i, n_vertices in enumerate([4, 5, 6, 8, 20, 60] * 5):
        rings = [rng.choices(lattice, k=n_vertices), rng.choices(lattice, k=3)]
        edges = [edge for points in rings for edge in pairwise([*points, points[0]])]
        wkts_by_pin[str(i)] = [
            polygon_wkt(
                *(
                    ring_wkt(*((float(x), float(y)) for x, y in points))
                    for points in rings
                )
            )
        ]
        if n_crossings := sum(edges_cross(p, q) for p, q in combinations(edges, 2)):
            expected[str(i)] = n_crossings
    wkts_by_pin["apart"] = [f"MULTIPOLYGON (({SQUARE}), ({box_ring_wkt(2, 2, 6, 6)}))"]
    assert (
        collect_by_key(
            find_self_intersecting_shapes(
                load_polygons(make_shapes_df(spark, wkts_by_pin))
            ),
            "pin",
            "n_crossings",
        )
        == expected
    )


def compute_max_deviation(points: list[complex], kept_indices: list[int]) -> float:
    deviations = [0.0]
    for start, end in pairwise(kept_indices):
        edge = points[end] - points[start]
        offsets = (point - points[start] for point in points[start + 1 : end])
        deviations += [
            abs(offset - edge * min(1, max(0, (offset / edge).real if edge else 0)))
            for offset in offsets
        ]
    return max(deviations)


def assert_within_tolerance(points: list[complex], kept_indices: list[int]) -> None:
    assert len(kept_indices) >= 4 and (kept_indices[0], kept_indices[-1]) == (
        0,
        len(points) - 1,
    )
    assert compute_max_deviation(points, kept_indices) <= 1 + 1e-9


@pytest.mark.parametrize("seed", range(30))
def test_simplification_stays_within_tolerance(seed):
    rng = np.random.default_rng(seed)
    steps = np.round(
        rng.normal(size=(rng.integers(8, 300), 2)) * rng.choice([0.01, 0.3, 1, 5]),
        seed % 3,
    ) @ [1, 1j]
    points = np.append(np.cumsum(steps), steps[0])
    assert_within_tolerance(list(points), simplify_ring(points, 1))


def test_simplification_straightens_zigzag():
    zigzag = [x + (0, 0.9j, -0.9j)[x % 3] for x in range(1, 299)]
    points = np.array([*zigzag, 300 + 50j, 50j, zigzag[0]])
    kept_indices = simplify_ring(points, 1)
    assert_within_tolerance(list(points), kept_indices)
    assert len(kept_indices) <= 10


def test_ring_reducible_to_two_edges_keeps_exactly_three():
    def make_zigzag(y_offset: float) -> list[complex]:
        return [complex(5 * i, y_offset + 0.9 * (-1) ** i) for i in range(1, 100)]

    points = np.array([0, 1, *make_zigzag(0.05), 500, *make_zigzag(-0.05)[::-1], 0])
    kept_indices = simplify_ring(points, 1)
    assert_within_tolerance(list(points), kept_indices)
    assert len(kept_indices) == 4


@pytest.mark.parametrize("seed", range(20))
def test_simplified_vertex_count_is_minimal(seed):
    rng = np.random.default_rng(seed)
    vertices = (
        rng.normal(size=(rng.integers(3, 10), 2)) * rng.choice([0.3, 1, 2]) @ [1, 1j]
    )
    points = [*vertices, vertices[0]]
    last_index = len(vertices)
    candidates = (
        [0, *inner, last_index]
        for size in range(2, last_index)
        for inner in combinations(range(1, last_index), size)
    )
    assert len(simplify_ring(np.array(points), 1)) == len(
        next(
            indices
            for indices in candidates
            if compute_max_deviation(points, indices) <= 1
        )
    )


def test_very_long_rings_are_simplified_globally():
    points = np.append(500 * np.exp(1j * np.linspace(0, math.tau, 9000)[:-1]), 500)
    kept_indices = simplify_ring(points, 1)
    assert_within_tolerance(list(points), kept_indices)
    assert kept_indices == sorted(set(kept_indices)) and len(kept_indices) == 51


def test_square_with_100k_points_simplifies_to_four_edges():
    corners = np.array([0, 1, 1 + 1j, 1j, 0]) * 25_000
    points = np.interp(np.linspace(0, 4, 100_001), range(5), corners)
    kept_indices = simplify_ring(points, 1)
    assert_within_tolerance(list(points), kept_indices)
    assert len(kept_indices) == 5


def test_duplicate_hole_does_not_split_parcel_block(spark):
    polygon_with_holes = polygon_wkt(
        box_ring_wkt(10, 10, 20, 20),
        box_ring_wkt(11, 11, 19, 19),
        box_ring_wkt(11, 11, 19, 19),
        box_ring_wkt(12, 12, 18, 18),
    )
    layer = make_shapes_df(
        spark,
        {
            "A": [polygon_with_holes],
            "B": [polygon_wkt(box_ring_wkt(0, 10, 10, 20))],
            "C": [polygon_wkt(box_ring_wkt(20, 10, 30, 20))],
        },
    )
    assert collect_sorted_tuples(parcel_blocks(load_polygons(layer))) == [
        (pin, "A", 3) for pin in "ABC"
    ]


def test_layers_may_use_the_same_shape_ids(spark):
    mapped = make_shapes_df(
        spark,
        {
            "right": [polygon_wkt(box_ring_wkt(4.05, 0, 8, 4))],
            "left": [polygon_wkt(box_ring_wkt(0, 0, 4, 4))],
        },
    )
    traced = make_shapes_df(
        spark, {"beyond": [polygon_wkt(box_ring_wkt(8.05, 0, 12, 4))]}
    )
    merged = collect_sorted_tuples(
        repair_layers(mapped=mapped, traced=traced),
        "layer",
        "shape_id",
        "pin",
        "repairs",
    )
    assert merged == [
        ("mapped", 1, "right", "snapped"),
        ("mapped", 2, "left", ""),
        ("traced", 1, "beyond", "snapped"),
    ]


def test_simplification_preserves_shape_structure(spark, sample_dir):
    wavy_ring = ring_wkt(
        *((x / 2, math.sin(x / 50)) for x in range(400)), (200, 90), (0, 90)
    )
    multipolygon_wkt = f"MULTIPOLYGON (({SQUARE}, {SQUARE}), ({SQUARE}, {wavy_ring}))"
    extra_shapes = make_df(
        spark, PARCEL_SHAPE, [{"shape_id": -1, "wkt": multipolygon_wkt}]
    )
    originals = read_table(spark, sample_dir, PARCEL_SHAPE).union(extra_shapes)
    wkt_by_id = collect_by_key(
        parse_shapes(originals).filter("status = 'ok'"), "shape_id", "wkt"
    )
    simplified = collect_dicts(
        parcels.simplified_shapes(spark, sample_dir).union(
            simplify_shapes(parse_shapes(extra_shapes))
        )
    )
    assert sorted(row["shape_id"] for row in simplified) == sorted(wkt_by_id)
    for row in simplified:
        before = parse_wkt_rings(wkt_by_id[row["shape_id"]])
        after = parse_wkt_rings(row["wkt"])
        assert re.sub(r"[^()]", "", row["wkt"]) == re.sub(
            r"[^()]", "", wkt_by_id[row["shape_id"]]
        )
        assert (row["n_points_before"], row["n_points_after"]) == (
            sum(map(len, before)),
            sum(map(len, after)),
        )
        for points, kept_points in zip(before, after):
            if points != kept_points:
                assert_within_tolerance(
                    points, [*map(points.index, kept_points[:-1]), len(points) - 1]
                )
            assert len(points) <= 100 or len(kept_points) <= len(points) / 5


def test_repair_shapes(spark, geometry):
    cases = {
        "sound": (polygon_wkt(box_ring_wkt(100, 0, 104, 4)), "", 16),
        "unclosed": ("POLYGON ((200 0, 204 0, 204 4, 200 4))", "salvaged", 16),
        "cut in a number": ("POLYGON ((300 0, 304 0, 304 40, 300 4", "salvaged", 80),
        "cut in a hole": (
            f"MULTIPOLYGON (({SQUARE}), ({box_ring_wkt(410, 0, 414, 4)}, (411 1, 412",
            "salvaged",
            32,
        ),
        "with heights": (
            "POLYGON Z ( (500 0 9, 504 0 9, 504 4 9, 500 0 9) )",
            "salvaged",
            8,
        ),
        "bow tie": (
            polygon_wkt(ring_wkt((600, 0), (604, 4), (604, 0), (600, 4))),
            "untangled",
            8,
        ),
        "open bow tie": (
            "POLYGON ((700 0, 704 4, 704 0, 700 4))",
            "salvaged,untangled",
            8,
        ),
        "left of a gap": (polygon_wkt(box_ring_wkt(800, 0, 804, 4)), "", 16),
        "right of a gap": (polygon_wkt(box_ring_wkt(804.05, 0, 808, 4)), "snapped", 16),
        "long side": (polygon_wkt(box_ring_wkt(900, 0, 910, 4)), "snapped", 40.35),
        "short side": (polygon_wkt(box_ring_wkt(903, 4.05, 907, 8.05)), "", 16),
    }
    unrepairable = {
        "too short": ["POLYGON ((1 2, 3"],
        "point": ["POINT (1 2)"],
        "missing": [None],
    }
    repaired = repair_shapes(
        make_shapes_df(
            spark, {pin: [case[0]] for pin, case in cases.items()} | unrepairable
        )
    )
    actual = collect_by_key(repaired, "pin", "wkt", "repairs", "status")
    for pin, (_, repairs, area) in cases.items():
        shape = geometry.read(actual[pin][0])
        assert actual[pin][1:] == (repairs, "ok"), pin
        assert shape.isValid() and shape.getArea() == pytest.approx(area), pin
    assert all(actual[pin][:2] == (wkt, "") for pin, (wkt,) in unrepairable.items())


@pytest.mark.parametrize("jitter", [0, 0.02])
def test_stacked_polygons_are_snapped_regardless_of_count(spark, jitter):
    rng, wkts_by_pin = np.random.default_rng(3), {}
    for x, n_copies in ((0, 24), (100, 25), (200, 1000)):
        corners = [(x + 4.05, 0), (x + 8, 0), (x + 8, 4), (x + 4.05, 4)]
        jittered_rings = (corners + rng.uniform(0, jitter, (n_copies, 4, 2))).tolist()
        wkts_by_pin |= {
            f"lot {x}": [polygon_wkt(box_ring_wkt(x, 0, x + 4, 4))],
            f"pile {x}": [polygon_wkt(ring_wkt(*ring)) for ring in jittered_rings],
        }
    repaired = collect_dicts(repair_shapes(make_shapes_df(spark, wkts_by_pin)))
    for x in (0, 100, 200):
        (lot_vertices,) = (
            set(parse_wkt_rings(row["wkt"])[0])
            for row in repaired
            if row["pin"] == f"lot {x}"
        )
        stacked_rows = [row for row in repaired if row["pin"] == f"pile {x}"]
        assert all(
            len(lot_vertices & set(parse_wkt_rings(row["wkt"])[0])) == 2
            and row["repairs"] == "snapped"
            for row in stacked_rows
        )


def test_merged_traced_shapes_have_no_self_intersections_or_slivers(spark, sample_dir):
    traced = read_table(spark, sample_dir, PARCEL_TRACING)
    merged = parcels.traced_parcel_merge(spark, sample_dir).select(
        *PARCEL_SHAPE.columns
    )
    polygons = load_polygons(merged.join(traced, "shape_id", "left_semi"))
    assert find_self_intersecting_shapes(polygons).isEmpty()

    def count_sliver_vertices(df) -> int:
        vertices = df.filter("pin IS NOT NULL").selectExpr(
            "pin", "inline(flatten(rings))"
        )
        pins, x, y = map(np.array, zip(*collect_sorted_tuples(vertices)))
        distances = np.hypot(x[:, None] - x, y[:, None] - y)
        return (
            ((0 < distances) & (distances <= 0.1) & (pins[:, None] != pins))
            .any(axis=1)
            .sum()
        )

    assert count_sliver_vertices(load_polygons(traced)) > 500
    assert count_sliver_vertices(polygons) == 0


def test_repair_gives_more_sample_parcels_a_centroid(spark, sample_dir):
    before = collect_by_key(
        parcels.parcel_centroids(spark, sample_dir), "pin", "x", "y"
    )
    repaired = parcels.parcel_shape_repair(spark, sample_dir)
    polygons = load_polygons(repaired.select(*PARCEL_SHAPE.columns))
    after = collect_by_key(
        parcel_centroids(build_parcel_footprints(polygons)), "pin", "x", "y"
    )
    assert before.keys() < after.keys()
    assert find_self_intersecting_shapes(polygons).isEmpty()
    salvaged_pins = {
        pin
        for (pin,) in collect_sorted_tuples(
            repaired.filter("repairs LIKE 'salvaged%'"), "pin"
        )
    }
    assert all(
        math.dist(before[pin], after[pin]) < 0.5
        for pin in before.keys() - salvaged_pins
    )
