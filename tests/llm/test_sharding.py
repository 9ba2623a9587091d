import math
import zlib
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lotline.llm import frames
from lotline.llm.queries import shard_assignments
from lotline.llm.sharding import (
    assign_shards,
    equal_weights,
    find_shard_moves,
    shard_of,
    write_shards,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import collect_by_key, collect_dicts, collect_sorted_tuples


@pytest.fixture(scope="module")
def keys(spark):
    return spark.range(40_000).toDF("doc_id")


def assert_contiguous_slots(rows: list[dict]) -> None:
    shard_sizes = Counter(row["shard"] for row in rows)
    assignments = sorted((row["shard"], row["slot"]) for row in rows)
    assert assignments == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


@pytest.mark.parametrize("n_shards", [5, 60])
def test_assigns_each_key_to_shard_with_highest_rendezvous_score(spark, n_shards):
    def rendezvous_score(key: int | None, shard: int) -> float:
        seed = 42 if key is None else xxh64_intdigest(str(key).encode(), 42)
        return (
            math.log(
                ((xxh64_intdigest(shard.to_bytes(4, "little"), seed) >> 12) + 0.5)
                / 2**52
            )
            / weights[shard]
        )

    weights = {3 * shard: 1 + shard % 4 for shard in range(n_shards)}
    doc_ids = [None, *range(-5, 500)]
    assigned_df = make_documents_df(spark, dict.fromkeys(doc_ids)).withColumn(
        "shard", shard_of("doc_id", weights)
    )
    assert collect_by_key(assigned_df, "doc_id", "shard") == {
        key: max(weights, key=partial(rendezvous_score, key)) for key in doc_ids
    }


def test_shard_sizes_are_proportional_to_weights(keys):
    shard_col = shard_of("doc_id", {3: 1, 7: 3, 8: 0, 9: 4}).alias("shard")
    assert collect_by_key(
        keys.groupBy(shard_col).count(), "shard", "count"
    ) == pytest.approx({3: 5e3, 7: 15e3, 9: 2e4}, rel=0.05)


@pytest.mark.parametrize("n_shards", [16, 48, 200])
def test_adding_shard_moves_proportional_share_of_keys_only_to_new_shard(
    keys, n_shards
):
    move_counts_df = (
        find_shard_moves(keys, equal_weights(n_shards), equal_weights(n_shards + 1))
        .groupBy("to_shard")
        .count()
    )
    assert collect_by_key(move_counts_df, "to_shard", "count") == pytest.approx(
        {n_shards: 40_000 / (n_shards + 1)}, rel=0.2
    )


def test_reducing_shard_weight_moves_records_only_from_that_shard(keys):
    assert collect_sorted_tuples(
        find_shard_moves(keys, equal_weights(4), equal_weights(4) | {2: 0.5})
        .select("from_shard")
        .distinct()
    ) == [(2,)]


@pytest.mark.parametrize("weights", [{}, {0: 0}, {0: 1, 1: -1}, {0: float("nan")}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        shard_of("doc_id", weights)


def test_slots_are_contiguous_and_independent_of_partitioning(spark, settings):
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [(key, None) for key in [*range(500), *[7] * 200, None, None]]
        )
    )
    assigned_rows = collect_dicts(assign_shards(docs_df, equal_weights(3)))
    assert_contiguous_slots(assigned_rows)
    assert_conflicting_columns_preserved(assigned_rows)
    settings({"spark.sql.shuffle.partitions": 2})
    assert sorted(
        collect_dicts(assign_shards(docs_df.repartition(5), equal_weights(3))), key=str
    ) == sorted(assigned_rows, key=str)


def test_hot_key_maps_to_one_shard_but_spans_multiple_tasks(keys, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    skewed_df = keys.selectExpr(
        "doc_id", "IF(doc_id % 3 = 0, 'hot', string(doc_id)) AS source"
    )
    assigned_df = assign_shards(skewed_df, equal_weights(4), key="source").selectExpr(
        "*", "spark_partition_id() AS task"
    )
    hot_key_rows = [row for row in collect_dicts(assigned_df) if row["source"] == "hot"]
    assert len({row["shard"] for row in hot_key_rows}) == 1
    assert (
        max(Counter(row["task"] for row in hot_key_rows).values())
        < len(hot_key_rows) / 2
    )


@pytest.mark.parametrize("common_id", [7, None])
def test_hot_id_gets_contiguous_slots_across_multiple_tasks(
    keys, settings, monkeypatch, common_id
):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 24,
        }
    )
    skewed_df = keys.select(
        F.when(F.col("doc_id") % 3 == 0, common_id)
        .otherwise(F.col("doc_id"))
        .alias("doc_id")
    )
    assigned_df = assign_shards(skewed_df, equal_weights(4))
    actual = collect_dicts(assigned_df.withColumn("task", F.spark_partition_id()))
    assert_contiguous_slots(actual)
    hot_key_rows = [row for row in actual if row["doc_id"] == common_id]
    assert (
        max(row["slot"] for row in hot_key_rows)
        - min(row["slot"] for row in hot_key_rows)
        == len(hot_key_rows) - 1
    )
    assert (
        max(Counter(row["task"] for row in hot_key_rows).values())
        < len(hot_key_rows) / 2
    )
    monkeypatch.setattr(frames, "MIN_CROWD_ROWS", len(actual))
    assert collect_sorted_tuples(
        assign_shards(skewed_df, equal_weights(4))
    ) == collect_sorted_tuples(assigned_df)


def test_write_shards_preserves_all_records(spark, tmp_path):
    texts = {doc_id: f"text {doc_id}" for doc_id in range(100)}
    write_shards(
        make_documents_df(spark, texts).toDF("id", "text"),
        equal_weights(2),
        f"{tmp_path}/out",
        "text",
        "id",
    )
    assert sorted(shard_dir.name for shard_dir in tmp_path.glob("out/shard=*")) == [
        "shard=0",
        "shard=1",
    ]
    assert collect_by_key(spark.read.parquet(f"{tmp_path}/out"), "id", "text") == texts


def test_null_text_has_same_size_and_checksum_as_empty_text(spark, tmp_path):
    make_documents_df(spark, {1: None, 2: ""}).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted_tuples(
        shard_assignments(spark, str(tmp_path)), "size", "text_crc32"
    ) == [(1, 0), (1, 0)]


def test_shard_assignments_reports_sizes_checksums_shards_and_slots(spark, sample_dir):
    actual = collect_dicts(shard_assignments(spark, sample_dir))
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_parquet_rows(sample_dir, "documents")
    }
    expected = {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert {
        row["doc_id"]: (row["size"], row["text_crc32"]) for row in actual
    } == expected
    assert {row["shard"] for row in actual} == set(range(16))
    assert all(row["grown_shard"] in (row["shard"], 16) for row in actual)
    assert_contiguous_slots(actual)
