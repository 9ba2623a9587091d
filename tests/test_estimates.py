"""Tests that check sketches and samples against exact results."""

import math
from collections import Counter, defaultdict
from statistics import fmean

import pyarrow.parquet as pq
import pytest

from lotline.operators.estimates import estimate_distinct_lookups
from lotline.operators.run_reports import stratified_sample
from lotline.queries import geocoding, places, upkeep
from lotline.sources.schemas import BASE_PERMIT
from tests.support import make_df, permit, run_named_sql, collect_sorted_tuples

JOIN_KEYS = {
    "inspection": ["permit_no"],
    "assoc_permit": ["base_id"],
    "parcel_shape": ["pin"],
    "base_permit": ["parcel_no", "lookup_key"],
}


@pytest.fixture(params=["sample_dir", "odd_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def get_city_by_permit(folder: str) -> dict[int, str]:
    return {
        row["base_id"]: row["city"] or ""
        for row in run_named_sql(folder, "keyed_permits").to_pylist()
    }


def test_approx_distinct_lookups_are_within_tolerance(spark, folder):
    groups = defaultdict(list)
    for row in run_named_sql(folder, "keyed_permits").to_pylist():
        for group in (("city", row["city"] or ""), ("all", "")):
            groups[group].append(row)
    actual = collect_sorted_tuples(upkeep.approx_distinct_lookups(spark, folder))
    assert [row[:3] for row in actual] == sorted(
        (*group, len(rows)) for group, rows in groups.items()
    )
    for grain, city, _, *estimates in actual:
        rows = groups[grain, city]
        parcels = {
            row["parcel_no"] for row in rows if (row["parcel_no"] or "").strip(" ")
        }
        assert estimates == pytest.approx(
            [len({row["lookup_key"] for row in rows}), len(parcels)], rel=0.05, abs=3
        )


@pytest.mark.parametrize("n_permits", [0, 1])
def test_distinct_estimate_is_zero_for_empty_or_blank_input(spark, n_permits):
    permits_df = make_df(spark, BASE_PERMIT, [permit(1, parcel_no=" ")] * n_permits)
    assert {
        row[2:] for row in collect_sorted_tuples(estimate_distinct_lookups(permits_df))
    } == {(n_permits, n_permits, 0)}


def test_approx_offset_quantiles_are_within_rank_error(spark, folder):
    city_by_permit = get_city_by_permit(folder)
    distances = defaultdict(list)
    for row in (
        run_named_sql(folder, "address_parcel_agreement")
        .sort_by("distance")
        .to_pylist()
    ):
        distances[city_by_permit[row["base_id"]]].append(row["distance"])
    actual = collect_sorted_tuples(places.approx_offset_quantiles(spark, folder))
    assert [row[:2] for row in actual] == sorted(
        (city, len(values)) for city, values in distances.items()
    )
    for city, n, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.01) * n), 1)
            max_rank = min(math.ceil((quantile + 0.01) * n), n)
            assert (
                distances[city][min_rank - 1] - 1e-5
                <= estimate
                <= distances[city][max_rank - 1] + 1e-5
            )


def test_finds_skewed_join_keys(spark, folder):
    actual = collect_sorted_tuples(upkeep.find_skewed_join_keys(spark, folder))
    tables = {name: pq.read_table(f"{folder}/{name}.parquet") for name in JOIN_KEYS}
    tables["base_permit"] = run_named_sql(folder, "keyed_permits")
    for table_name, table in tables.items():
        for column in JOIN_KEYS[table_name]:
            counts = Counter(map(str, table[column].drop_null().to_pylist()))
            reported = {
                row[1]: row[2:] for row in actual if row[0] == f"{table_name}.{column}"
            }
            assert reported.keys() >= {
                value for value, n in counts.items() if n >= 0.008 * len(table)
            }
            for value, (estimate, total) in reported.items():
                assert total == len(table) and counts[value] >= 0.007 * total
                assert abs(estimate - counts[value]) <= 0.001 * total


def test_sample_selects_up_to_five_rows_per_stratum(spark, folder):
    city_by_permit = get_city_by_permit(folder)
    strata = defaultdict(set)
    for row in run_named_sql(folder, "resolved_locations").to_pylist():
        if row["x"]:
            strata[city_by_permit[row["base_id"]], row["source"]].add(row["base_id"])
    sample = collect_sorted_tuples(geocoding.review_sample(spark, folder))
    expected = [
        (*stratum, i + 1, len(ids))
        for stratum, ids in strata.items()
        for i in range(min(5, len(ids)))
    ]
    assert [(*row[:3], row[4]) for row in sample] == sorted(expected)
    assert all(row[3] in strata[row[:2]] for row in sample) and len(
        {row[3] for row in sample}
    ) == len(sample)


def test_sample_is_uniform_and_depends_on_seed_not_row_order(spark):
    columns = [
        "id AS base_id",
        "string(id DIV 100) AS city",
        "'address' AS source",
        "1 AS x",
    ]
    resolved_df = spark.range(40_000).selectExpr(*columns)
    sample = collect_sorted_tuples(stratified_sample(resolved_df))
    mean_rank = fmean((row[3] % 100 + 0.5) / 100 for row in sample)
    assert mean_rank == pytest.approx(0.5, abs=1 / math.sqrt(len(sample)))
    assert (
        collect_sorted_tuples(stratified_sample(resolved_df.repartition(5)))
        == sample
        != collect_sorted_tuples(stratified_sample(resolved_df, seed=1))
    )
