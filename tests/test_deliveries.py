"""Tests for incrementally refreshing open projects as new input files arrive."""

import random
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lotline.plans.deliveries import refresh_open_projects
from lotline.plans.standing import MaterializedLookups
from lotline.rules import EligibilityRules
from lotline.sources.keyed import KeyedTable
from lotline.sources.schemas import (
    BASE_PERMIT,
    INSPECTION,
    INSPECTION_TYPE,
    MASTER_PERMIT,
    STATUS_TABLES,
)
from lotline.sources.tables import SourceError, list_files, read_files
from tests.histories import INSPECTION_TYPES, query_open_projects, make_random_row
from tests.support import (
    make_arrow_table,
    make_df,
    measuring,
    make_open_master_permits,
    collect_sorted_tuples,
    write_input,
)

ROUTINE_INSPECTIONS = [{"permit_no": "blanket", "code": "X", "result": "A"}] * 50_000


class IncrementalInput:
    """An append-only input directory that tracks all rows delivered to it."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.rows = {table.name: [] for table in STATUS_TABLES}
        self._numbers = count()
        for table in STATUS_TABLES:
            (folder / f"{table.name}.parquet").mkdir(parents=True)
        pq.write_table(
            make_arrow_table(INSPECTION_TYPE, INSPECTION_TYPES),
            folder / "inspection_type.parquet",
        )
        pq.write_table(
            make_arrow_table(BASE_PERMIT, []), folder / "base_permit.parquet"
        )

    def deliver(self, **rows: list[dict]) -> None:
        for table in (table for table in STATUS_TABLES if table.name in rows):
            self.rows[table.name] += rows[table.name]
            path = (
                self.folder / f"{table.name}.parquet" / f"{next(self._numbers)}.parquet"
            )
            pq.write_table(make_arrow_table(table, rows[table.name]), path)


def test_counts_new_files_exactly_once_without_rereading_history(
    spark, tmp_path, outputs, monkeypatch
):
    def append_batch(**row_counts: int) -> list[tuple]:
        source.deliver(
            **{
                name: [make_random_row(rng, name) for _ in range(n_rows)]
                for name, n_rows in row_counts.items()
            }
        )
        return query_open_projects(tmp_path / "whole", **source.rows)

    def fail_before_file_log_commit(table: KeyedTable, part: str, **metadata) -> None:
        if table.path.endswith("counts/files"):
            raise InterruptedError
        add_part(table, part, **metadata)

    rng = random.Random(3)
    source = IncrementalInput(tmp_path / "a 100% new input")
    add_part = KeyedTable.add_part
    lookups = MaterializedLookups(outputs, str(source.folder))
    source.deliver(inspection=ROUTINE_INSPECTIONS)
    for row_counts in (
        {"master_permit": 20, "assoc_permit": 40, "inspection": 3},
        {"assoc_permit": 20},
    ):
        previous = append_batch(**row_counts)
        assert collect_sorted_tuples(lookups.open_projects().read()) == previous

    expected = append_batch(master_permit=20, inspection=15)
    with measuring(spark) as metrics:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(KeyedTable, "add_part", fail_before_file_log_commit)
            lookups.open_projects()
        assert collect_sorted_tuples(lookups.open_projects().read()) == expected
    assert set(expected) - set(previous) and set(previous) - set(expected)
    assert metrics["rows_read"] < len(ROUTINE_INSPECTIONS) / 10
    counts = KeyedTable(
        spark,
        f"{outputs.publication('lookups/deliveries').folders()[0]}/counts/projects",
        ["base_id"],
    )
    assert collect_sorted_tuples(counts.read().selectExpr("sum(n_masters)")) == [(40,)]


def test_replaced_file_or_changed_rules_trigger_full_refresh(tmp_path, outputs):
    input_dir = write_input(
        tmp_path / "in", master_permit=make_open_master_permits(1, 2)
    )
    assert collect_sorted_tuples(refresh_open_projects(outputs, input_dir).read()) == [
        (1,),
        (2,),
    ]
    pq.write_table(
        make_arrow_table(MASTER_PERMIT, make_open_master_permits(2, 3)),
        f"{input_dir}/master_permit.parquet",
    )
    assert collect_sorted_tuples(refresh_open_projects(outputs, input_dir).read()) == [
        (2,),
        (3,),
    ]
    assert (
        collect_sorted_tuples(
            refresh_open_projects(
                outputs, input_dir, EligibilityRules(cutoff_year=2030)
            ).read()
        )
        == []
    )


def test_read_files_preserves_partition_values_and_validates_schema(spark, tmp_path):
    inspections_df = make_df(
        spark,
        INSPECTION,
        [{"request_id": 1, "code": "F"}, {"request_id": 2, "code": "X"}],
    )
    inspections_df.write.partitionBy("code").parquet(f"{tmp_path}/inspection.parquet")
    (first_path,), _ = collect_sorted_tuples(
        list_files(spark, str(tmp_path), INSPECTION), "path"
    )
    assert collect_sorted_tuples(
        read_files(spark, str(tmp_path), INSPECTION, [first_path]), "request_id", "code"
    ) == [(1, "F")]

    invalid_file = tmp_path / "inspection.parquet" / "code=F" / "lacking.parquet"
    pq.write_table(
        make_arrow_table(INSPECTION, []).drop_columns(["code", "result"]), invalid_file
    )
    with pytest.raises(SourceError, match="result is missing"):
        read_files(spark, str(tmp_path), INSPECTION, [str(invalid_file)])
    with pytest.raises(SourceError, match="cannot list"):
        list_files(spark, str(tmp_path), MASTER_PERMIT)
