"""Tests for model accuracy on held-out rows and for invariants that must hold for any input."""

import math
import random
from itertools import combinations
from statistics import fmean, median

import numpy as np
import pyarrow as pa
import pytest

from lotline.geometry.neighbourhoods import located_points
from lotline.models.theil_sen import fit_lines, slopes_below
from lotline.models.zip_areas import predict_zips
from lotline.models.zones import assign_work_zones
from lotline.queries.predictions import (
    address_match_model,
    address_miss_model,
    inspection_zones,
    zip_from_location_model,
)
from lotline.sources.schemas import ADDRESS_SITE, BASE_PERMIT
from lotline.sources.tables import read_table
from tests.support import (
    collect_by_key,
    make_df,
    permit,
    collect_dicts,
    site,
    get_sorted_sql_column,
    collect_sorted_tuples,
)


def test_miss_model_auc_and_calibration_on_held_out_permits(spark, sample_dir):
    predictions = address_miss_model(spark, sample_dir).toArrow().to_pandas()
    assert sorted(predictions.base_id[predictions.missed]) == get_sorted_sql_column(
        sample_dir, "unmatched_permits", "base_id"
    )
    assert predictions.held_out.equals(predictions.base_id % 5 == 0)

    held_out = predictions[predictions.held_out]
    miss_scores = held_out.miss_probability[held_out.missed].values
    hit_scores = held_out.miss_probability[~held_out.missed].values
    area_under_curve = (np.sign(miss_scores[:, None] - hit_scores).mean() + 1) / 2
    assert area_under_curve >= 0.75
    assert held_out.miss_probability.mean() == pytest.approx(
        held_out.missed.mean(), abs=0.06
    )


def test_zip_model_accuracy_on_held_out_sites(spark, sample_dir):
    held_out = collect_dicts(
        zip_from_location_model(spark, sample_dir).where(
            "held_out AND known_zip IS NOT NULL"
        )
    )
    assert len(held_out) >= 100
    assert fmean(row["predicted_zip"] == row["known_zip"] for row in held_out) >= 0.9


def test_zip_predictions_use_only_training_sites_regardless_of_distance(spark):
    held_out = [site(5, 10, 20, zip="55555"), site(10, -1.9e9, 1.9e9, zip=None)]
    assert (
        collect_sorted_tuples(
            predict_zips(make_df(spark, ADDRESS_SITE, held_out)), "predicted_zip"
        )
        == [(None,)] * 2
    )
    all_sites = make_df(spark, ADDRESS_SITE, [*held_out, site(1, 5e5, 2e6)])
    assert (
        collect_sorted_tuples(predict_zips(all_sites), "predicted_zip")
        == [("32001",)] * 3
    )


@pytest.mark.parametrize(
    "model",
    [
        address_match_model,
        address_miss_model,
        zip_from_location_model,
        inspection_zones,
    ],
)
def test_models_are_deterministic_across_partitionings_on_edge_case_rows(
    spark, settings, odd_dir, model
):
    baseline = collect_sorted_tuples(model(spark, odd_dir))
    settings(
        {
            "spark.sql.shuffle.partitions": 3,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    assert baseline and collect_sorted_tuples(model(spark, odd_dir)) == baseline


def assert_good_zones(permits, zones) -> None:
    """Assert 12 zones, nearest-centre assignment, inertia well below a single cluster's, and converged centres."""
    assignments = zones.join(permits, "base_id").toArrow().to_pandas()
    points = (assignments.x + 1j * assignments.y).values
    centres = (assignments.centre_x + 1j * assignments.centre_y).values
    assert sorted(
        zone_no for zone_no, _ in set(zip(assignments.zone_no, centres))
    ) == list(range(1, 13))
    assert abs(points - centres) == pytest.approx(
        abs(points[:, None] - np.unique(centres)).min(axis=1)
    )
    inertia = (abs(points - centres) ** 2).sum()
    assert inertia <= len(points) * points.var() / 5
    clusters = [points[centres == centre] for centre in np.unique(centres)]
    assert sum(len(cluster) * cluster.var() for cluster in clusters) >= 0.98 * inertia


def test_inspection_zones_on_sample_data(spark, sample_dir):
    zones = inspection_zones(spark, sample_dir)
    assert sorted(collect_by_key(zones, "base_id", "zone_no")) == get_sorted_sql_column(
        sample_dir, "nearby_open_permits", "base_id"
    )
    assert_good_zones(read_table(spark, sample_dir, BASE_PERMIT), zones)


@pytest.mark.parametrize(
    "points",
    [
        pytest.param(
            [(5.0**power, 0.0) for power in range(13)] * 3,
            id="one place more than zones",
        ),
        pytest.param(
            [(1 + x / 100, y / 100) for x in range(30) for y in range(30)],
            id="all within one map unit",
        ),
        pytest.param(
            [(1.0 + x, 0.0) for x in range(500)] + [(1.9e9, 0.0)], id="one far outlier"
        ),
    ],
)
def test_zones_handle_edge_case_distributions(spark, points):
    permits = make_df(
        spark,
        BASE_PERMIT,
        [permit(base_id, x=x, y=y) for base_id, (x, y) in enumerate(points)],
    )
    assert_good_zones(permits, assign_work_zones(located_points(permits)))


def test_one_zone_per_location_when_fewer_locations_than_zones(spark):
    permits = make_df(
        spark,
        BASE_PERMIT,
        [permit(base_id, x=x, y=0.0) for base_id, x in enumerate([7.0, 3.0, 7.0])],
    )
    assert collect_sorted_tuples(assign_work_zones(located_points(permits))) == [
        (0, 2, 7, 0),
        (1, 1, 3, 0),
        (2, 2, 7, 0),
    ]


def make_noisy_line(seed: int, n: int) -> list[tuple[int, float]]:
    rng = random.Random(seed)
    positions = [0, 1, *rng.choices(range(n), k=n - 2)]
    return [
        (p, 2e6 + 0.8 * p + rng.choice([0, rng.gauss(0, 5), rng.gauss(0, 1e5)]))
        for p in positions
    ]


def compute_pairwise_slopes(points: list[tuple[int, float]]) -> list[float]:
    return [
        (b[1] - a[1]) / (b[0] - a[0])
        for a, b in combinations(points, 2)
        if a[0] != b[0]
    ]


@pytest.mark.parametrize("n", [2, 3, 64, 65])
def test_slope_count_matches_brute_force(n):
    points = make_noisy_line(n, n)
    for threshold in (-math.pi, 0.7, 0.9, 1e9):
        assert slopes_below(np.array(points).T, threshold) == sum(
            slope < threshold for slope in compute_pairwise_slopes(points)
        )


def test_fit_lines_matches_brute_force_for_short_and_long_series(spark):
    series = {f"{n} points": make_noisy_line(n, n) for n in (9, 40, 151)} | {
        "flat": [(p, 7.0) for p in range(30)]
    }
    rows = [
        {
            "series": name,
            "n_points": len(points),
            "point_id": i,
            "position": position,
            "value": value,
        }
        for name, points in series.items()
        for i, (position, value) in enumerate(points)
    ]
    lines = fit_lines(
        spark.createDataFrame(pa.Table.from_pylist(rows)),
        max_listed=10,
        block_points=50,
    )
    actual = collect_by_key(lines, "series", "slope", "intercept")
    for name, points in series.items():
        slope = median(compute_pairwise_slopes(points))
        intercept = median(value - slope * position for position, value in points)
        assert actual[name] == pytest.approx((slope, intercept), rel=0, abs=1e-6), name
