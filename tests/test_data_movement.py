"""Tests for read and shuffle volume, measured with Spark stage metrics."""

import pytest

from lotline.geometry.shapes import filter_referenced_shapes
from lotline.operators.bloom import possibly_matching
from lotline.operators.partitioning import rows_matching
from lotline.plans.geocode import publish_in_buckets, run_geocoding
from lotline.plans.merges import merge_permit_feed
from lotline.session import run_concurrently
from lotline.sources import keyed
from lotline.sources.keyed import KeyedTable
from lotline.sources.scratch import materialize
from tests.support import (
    RUN_AT,
    measuring,
    permit,
    make_permit_edit,
    collect_sorted_tuples,
)
from tests.town import TOWN, write_town


@pytest.fixture(autouse=True)
def without_broadcast_joins(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})


def test_bloom_filter_drops_unreferenced_shapes_before_shuffle(spark):
    shapes_df = materialize(
        spark.range(100_000).selectExpr(
            "string(id DIV 2) AS pin", "sha2(string(id), 512) AS wkt"
        )
    )
    permits_df = materialize(
        spark.range(1000).selectExpr(
            "nullif(string(id * 50), '0') AS parcel_no", "parcel_no AS pin"
        )
    )
    with measuring(spark) as baseline_metrics:
        expected = collect_sorted_tuples(rows_matching(shapes_df, permits_df, "pin"))
    with measuring(spark) as bloom_metrics:
        assert (
            collect_sorted_tuples(filter_referenced_shapes(shapes_df, permits_df))
            == expected
        )
    assert (
        len(expected) == 1998
        and bloom_metrics["bytes_shuffled"] < baseline_metrics["bytes_shuffled"] / 20
    )


@pytest.mark.parametrize(
    ("max_bytes", "n_passing"),
    [(20_000, range(10_000, 10_300)), (6000, range(15_000, 40_000))],
)
def test_smaller_bloom_filter_adds_false_positives_but_no_false_negatives(
    spark, max_bytes, n_passing
):
    df = spark.range(100_000)
    keys_df = spark.range(10_000).selectExpr("int(id) AS id")
    counts = (
        possibly_matching(df, keys_df, "id", max_bytes)
        .selectExpr("count(*)", "count_if(id < 10000)")
        .first()
    )
    assert counts[0] in n_passing and counts[1] == 10_000
    assert possibly_matching(df, keys_df, "id", max_bytes // 10) is df


def test_rerun_does_not_shuffle_permits_or_history(spark, tmp_path):
    extra_ids = range(100, 50_100)
    input_dir = write_town(
        tmp_path / "in",
        base_permit=TOWN["base_permit"] + [permit(base_id) for base_id in extra_ids],
        assoc_permit=[{"base_id": base_id} for base_id in extra_ids],
        permit_edit=[make_permit_edit(1, 3, RUN_AT), make_permit_edit(2, 99, RUN_AT)],
    )
    output_dir = str(tmp_path / "a folder's name")
    publish_in_buckets(spark, input_dir, output_dir, min_buckets=4)
    with measuring(spark) as initial_metrics:
        run_geocoding(spark, input_dir, output_dir, RUN_AT)
    with measuring(spark) as rerun_metrics:
        merge_permit_feed(spark, input_dir, output_dir)
        permits_df = run_geocoding(spark, input_dir, output_dir)
        assert permits_df.count() == 50_007
    assert collect_sorted_tuples(
        permits_df.filter("x IS NOT NULL"), "base_id", "x"
    ) == [(1, 10), (2, 102), (3, 10), (6, 10)]
    assert (
        initial_metrics["rows_shuffled"] > 50_000
        and rerun_metrics["rows_shuffled"] < 500
    )


def test_key_lookup_reads_similar_row_count_as_table_grows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "BUCKET_BYTES", 64 * 1024)
    keys_df = materialize(spark.range(5, 15))
    rows_read = []
    for n_rows in (20_000, 200_000):
        table = KeyedTable(spark, tmp_path / str(n_rows), ["id"])
        table.upsert(
            materialize(
                spark.range(n_rows).selectExpr(
                    "id", "0 AS step", "sha2(string(id), 256) AS filler"
                )
            )
        )
        table.upsert(
            spark.range(10).selectExpr("id", "1 AS step", "'' AS filler"),
            remove_where="id = 5",
        )
        with measuring(spark) as metrics:
            assert collect_sorted_tuples(table.look_up(keys_df), "id", "step") == [
                (key, int(key < 10)) for key in range(6, 15)
            ]
        rows_read.append(metrics["rows_read"])
    assert rows_read[1] < 2 * rows_read[0] and rows_read[1] < 20_000


def test_partial_key_lookup_filters_rows_before_merge(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["lot", "piece"])
    table.upsert(
        spark.range(40_000).selectExpr(
            "id DIV 2 AS lot", "id % 2 AS piece", "0 AS step"
        )
    )
    table.upsert(
        spark.range(10_000).selectExpr("id AS lot", "1L AS piece", "1 AS step"),
        remove_where="lot = 9998",
    )
    keys_df = materialize(spark.range(9998, 10_001).toDF("lot"))
    with measuring(spark) as metrics:
        actual = sorted(collect_sorted_tuples(table.look_up(keys_df)))
    assert actual == [
        (9998, 0, 0),
        (9999, 0, 0),
        (9999, 1, 1),
        (10_000, 0, 0),
        (10_000, 1, 0),
    ]
    assert metrics["rows_shuffled"] < 500


def test_metrics_handle_concurrent_shuffle_reuse_and_stage_eviction(spark):
    n_shuffles = 20
    rdd = spark.range(1, numPartitions=1)._jdf.javaRDD()
    for _ in range(n_shuffles):
        rdd = rdd.repartition(1)
    slow_rdd = rdd.union(
        spark.sql("SELECT reflect('java.lang.Thread', 'sleep', 1000L)")._jdf.javaRDD()
    )
    with measuring(spark) as metrics:
        rdd.count()
        run_concurrently(spark, slow_rdd.count, slow_rdd.count)
        # Spark retains 1,000 stages, so these jobs evict the skipped stages shared by the two concurrent jobs.
        for _ in range(1200 // n_shuffles):
            rdd.count()
    assert metrics["rows_shuffled"] == n_shuffles
