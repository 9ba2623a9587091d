"""Tests for schema-validated reads, published tables, scratch storage, snapshots and CSV files."""

import math
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException

from lotline.plans.journal import Change, Journal
from lotline.plans.loads import load_csv, load_snapshot
from lotline.plans.outputs import Outputs
from lotline.sources.delimited import write_csv
from lotline.sources.keyed import KeyedTable
from lotline.sources.published import VersionedManifest, PublishedTable
from lotline.sources.schemas import (
    BASE_PERMIT,
    INSPECTION_TYPE,
    MAP_TABLES,
    PERMIT_TABLES,
)
from lotline.sources.scratch import materialize, scratch_scope
from lotline.sources.tables import SourceError, read_table, table_path
from tests.support import (
    assert_same_rows,
    make_df,
    measuring,
    permit,
    collect_dicts,
    collect_sorted_tuples,
    write_input,
)


def test_read_fails_on_column_type_mismatch(spark, tmp_path):
    spark.sql("SELECT 'F' AS code, 1L AS is_final, 2 AS kind").write.parquet(
        table_path(tmp_path, INSPECTION_TYPE)
    )
    with pytest.raises(SourceError, match="is_final is bigint, expected int"):
        read_table(spark, str(tmp_path), INSPECTION_TYPE)


def test_read_fails_on_missing_table(spark, tmp_path):
    with pytest.raises(SourceError, match="base_permit: cannot read"):
        read_table(spark, str(tmp_path), BASE_PERMIT)


def test_manifest_loads_latest_published_version(spark, tmp_path):
    for version in range(10):
        manifest = VersionedManifest(spark, tmp_path)
        assert (manifest.version, manifest.notes) == (
            version,
            {"last": version - 1} if version else {},
        )
        manifest.publish([], last=version)


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = PublishedTable(spark, tmp_path)
    table.replace(spark.range(2))
    with pytest.raises(SparkRuntimeException):
        table.replace(spark.range(100).filter("assert_true(id < 99) IS NULL"))
    assert collect_sorted_tuples(PublishedTable(spark, tmp_path).read()) == [(0,), (1,)]


def test_second_writer_cannot_overwrite_the_first(spark, tmp_path):
    first_writer = PublishedTable(spark, tmp_path)
    second_writer = PublishedTable(spark, tmp_path)
    first_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.replace(spark.range(5))
    assert PublishedTable(spark, tmp_path).read().count() == 1


def test_repeated_appends_preserve_rows_and_limit_part_count(spark, tmp_path):
    table = PublishedTable(spark, tmp_path, max_additions=2)
    for _ in range(6):
        table.append(spark.range(2))
        assert len(table.parts) <= 3
    assert collect_sorted_tuples(table.read()) == [(0,)] * 6 + [(1,)] * 6


def test_part_merging_and_compaction_preserve_upserts(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["id"], max_additions=2)
    table.replace(spark.range(4).selectExpr("id", "0 AS step"))
    expected = dict.fromkeys(range(4), 0)
    for step, deleted_id in enumerate([1, 2, 4, 5], start=1):
        table.upsert(
            spark.range(step, step + 3).selectExpr("id", f"{step} AS step"),
            remove_where=f"id = {deleted_id}",
        )
        expected |= dict.fromkeys(range(step, step + 3), step)
        del expected[deleted_id]
        assert collect_sorted_tuples(table.read()) == sorted(expected.items())
        assert len(table.parts) <= 3
    table.compact()
    assert (collect_sorted_tuples(table.read()), len(table.parts)) == (
        sorted(expected.items()),
        1,
    )


def test_small_upserts_do_not_rewrite_base_part_and_lookups_prune_files(
    spark, tmp_path
):
    table = KeyedTable(spark, tmp_path, ["id"], max_additions=2)
    table.replace_in_buckets(
        materialize(spark.range(50_000).selectExpr("id", "0 AS step")), min_buckets=4
    )
    base_part = table.parts[0]
    for step in range(1, 4):
        table.upsert(spark.range(step, step + 1).selectExpr("id", f"{step} AS step"))
    assert table.parts[0] == base_part and len(table.parts) == 2
    for key, step in ((2, 2), (77, 0)):
        with measuring(spark) as metrics:
            assert collect_sorted_tuples(table.look_up(spark.range(key, key + 1))) == [
                (key, step)
            ]
        assert metrics["rows_read"] < 50_000 / 3
    assert collect_sorted_tuples(table.look_up(spark.range(0))) == []


def test_journal_commit_is_atomic_across_tables(spark, tmp_path, monkeypatch):
    def commit_changes(base_id: int, condition: str = "true") -> None:
        updates_df = spark.range(base_id, base_id + 1).toDF("base_id")
        affected_keys_df = spark.range(9).toDF("base_id")
        changes = {
            "pending": Change(updates_df, affected_keys_df),
            "open_projects": Change(updates_df.filter(condition), affected_keys_df),
        }
        Journal(outputs, "job").commit(changes, last=base_id)

    def read_committed_state() -> list:
        state = Journal(outputs, "job").state
        return [
            state["last"],
            *(
                collect_sorted_tuples(outputs.keyed(name).read())
                for name in ("pending", "open_projects")
            ),
        ]

    outputs = Outputs(spark, str(tmp_path))
    original_add_part = KeyedTable.add_part
    commit_changes(1)
    with pytest.raises(SparkRuntimeException):
        commit_changes(2, "assert_true(base_id < 0) IS NULL")
    assert read_committed_state() == [1, [(1,)], [(1,)]]

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            KeyedTable,
            "add_part",
            lambda *args, **kwargs: (original_add_part(*args, **kwargs), 1 / 0),
        )
        commit_changes(3)
    assert read_committed_state() == [3, [(3,)], [(3,)]]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        scratch_file = Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)
        assert scratch_file.exists()
    assert not scratch_file.parent.exists()
    if checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None):
        assert scratch_file.is_relative_to(urlparse(checkpoint_dir).path)


def test_snapshot_copies_all_rows_and_reports_column_stats_in_manifest(
    spark, tmp_path, odd_dir
):
    load_snapshot(spark, odd_dir, str(tmp_path))
    manifest_df = load_snapshot(spark, odd_dir, str(tmp_path))
    (snapshot_dir,) = Outputs(spark, str(tmp_path)).publication("snapshot").folders()
    expected = []
    for table in PERMIT_TABLES + MAP_TABLES:
        rows = collect_dicts(read_table(spark, odd_dir, table))
        assert sorted(
            map(repr, collect_dicts(read_table(spark, snapshot_dir, table)))
        ) == sorted(map(repr, rows))
        for column, data_type in table.columns.items():
            values = [row[column] for row in rows if row[column] is not None]
            string_stats = (
                (sum(not v.strip(" ") for v in values), sum(map(len, values)))
                if data_type == "string"
                else (None, None)
            )
            expected.append(
                (table.name, column, len(rows), len(rows) - len(values), *string_stats)
            )
    assert_same_rows(collect_sorted_tuples(manifest_df), expected)


@pytest.mark.parametrize(
    ("tables", "problem"),
    [
        ({"base_permit": [permit(1), permit(1)]}, "base_id 1 is repeated"),
        ({"assoc_permit": [{}]}, "base_id is NULL"),
    ],
)
def test_snapshot_with_duplicate_or_null_key_is_not_published(
    spark, tmp_path, tables, problem
):
    with pytest.raises(SourceError, match=problem):
        load_snapshot(
            spark, write_input(tmp_path / "in", **tables), str(tmp_path / "out")
        )
    assert not Outputs(spark, str(tmp_path / "out")).publication("snapshot").exists


def test_csv_round_trip_preserves_values(spark, tmp_path):
    # Synthetic strings that cover CSV parsing edge cases.
    strings = [
        None,
        "",
        " ",
        "\t",
        "%N",
        "%0A",
        "%",
        '"',
        '""',
        '"a"',
        ",",
        "\\",
        '\\"',
        "\r",
        "\r\n",
        "#",
        "007",
    ]
    strings += [
        "\0",
        "\N{BYTE ORDER MARK}",
        "\N{LINE SEPARATOR}\x85\x1a",
        " x ",
        "é" * 100_000,
    ]
    numbers = [
        0.1 + 0.2,
        5e-324,
        -1.7976931348623157e308,
        math.inf,
        -math.inf,
        math.nan,
    ]
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 0, 1),
        datetime(1, 1, 1),
        datetime(1582, 10, 10),
        datetime.max,
    ]
    overrides = [{"street": text, "geocoded_address": text} for text in strings]
    overrides += [{"x": number} for number in numbers] + [
        {"geocoded_at": timestamp} for timestamp in timestamps
    ]
    permits_df = make_df(
        spark,
        BASE_PERMIT,
        [permit(base_id, **fields) for base_id, fields in enumerate(overrides)],
    )
    write_csv(permits_df, str(tmp_path / "csv"))
    loaded_df = load_csv(
        spark, str(tmp_path / "csv"), str(tmp_path / "out"), BASE_PERMIT
    )
    assert repr(collect_sorted_tuples(loaded_df)) == repr(
        collect_sorted_tuples(permits_df)
    )


def test_malformed_csv_lines_are_quarantined(spark, tmp_path):
    # Synthetic, intentionally malformed lines.
    malformed_lines = ['"E,1,2', "B,one,2", "C,1", "D,1,2,3"]
    (tmp_path / "types.csv").write_text(
        "\n".join(["code,is_final,kind", *malformed_lines, "A,1,%N"])
    )
    assert collect_sorted_tuples(
        load_csv(spark, str(tmp_path / "types.csv"), str(tmp_path), INSPECTION_TYPE)
    ) == [("A", 1, None)]
    quarantine = Outputs(spark, str(tmp_path)).table("inspection_type_csv_quarantine")
    assert collect_sorted_tuples(quarantine.read()) == [
        (line,) for line in malformed_lines
    ]
