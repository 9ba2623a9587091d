"""Tests for the pending list as permits and inspections are inserted, updated and deleted."""

import random
from functools import partial
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lotline.plans.geocode import run_geocoding
from lotline.plans.pending_list import PendingList
from lotline.rules import EligibilityRules
from lotline.sources.schemas import MASTER_PERMIT, STATUS_TABLES
from lotline.streaming.status import StatusFeeds, start_pending_list
from tests.histories import INSPECTION_TYPES, make_random_row
from tests.support import (
    RECENT,
    RUN_AT,
    make_arrow_table,
    make_df,
    make_open_master_permits,
    permit,
    get_sorted_sql_column,
    collect_sorted_tuples,
    write_input,
)
from tests.town import write_town


@pytest.fixture
def deliver(spark, tmp_path, outputs):
    """Return a function that writes a file of (change_id, before, after) rows to each feed and runs the job."""
    feeds = StatusFeeds(
        *(str(tmp_path / table.name) for table in STATUS_TABLES),
        str(tmp_path / "checkpoint"),
    )
    file_numbers = count()

    def process_changes(locate: bool = False, **changes: list[tuple]) -> None:
        for table in STATUS_TABLES:
            row_type = pa.struct(make_arrow_table(table, []).schema)
            schema = pa.schema(
                {"change_id": pa.int64(), "before": row_type, "after": row_type}
            )
            rows = [
                dict(zip(schema.names, change))
                for change in changes.get(table.name, [])
            ]
            (tmp_path / table.name).mkdir(exist_ok=True)
            pq.write_table(
                pa.Table.from_pylist(rows, schema),
                tmp_path / table.name / f"{next(file_numbers)}.parquet",
            )
        start_pending_list(
            spark, feeds, str(tmp_path / "in"), outputs.folder, locate
        ).awaitTermination()

    return process_changes


def test_pending_list_matches_full_recompute_after_every_batch(
    tmp_path, outputs, deliver
):
    rng, change_ids = random.Random(1), count()
    write_snapshot = partial(
        write_input,
        base_permit=[permit(base_id) for base_id in range(40)],
        inspection_type=INSPECTION_TYPES,
    )
    row_counts = {"master_permit": 30, "assoc_permit": 40, "inspection": 12}
    tables = {
        name: [make_random_row(rng, name) for _ in range(n_rows)]
        for name, n_rows in row_counts.items()
    }
    tables = {name: rows + rows[:4] for name, rows in tables.items()}
    pending = PendingList(outputs, write_snapshot(tmp_path / "in", **tables))
    for name in tables:
        Path(tmp_path, "in", f"{name}.parquet").write_text(
            "made unreadable for the test"
        )

    ids_by_batch = []
    changes = {name: [] for name in tables}
    for batch in range(3):
        for name, rows in tables.items():
            for operation in ("add", "replace", "delete") * 3:
                before = (
                    None if operation == "add" else rows.pop(rng.randrange(len(rows)))
                )
                after = None if operation == "delete" else make_random_row(rng, name)
                rows += [after] if after else []
                changes[name].append((next(change_ids), before, after))
        deliver(**changes)
        ids_by_batch.append(
            [base_id for (base_id,) in collect_sorted_tuples(pending.read(), "base_id")]
        )
        assert ids_by_batch[-1] == get_sorted_sql_column(
            write_snapshot(tmp_path / f"after {batch}", **tables),
            "pending_permits",
            "base_id",
        )
    assert set(ids_by_batch[0]) - set(ids_by_batch[2]) and set(ids_by_batch[2]) - set(
        ids_by_batch[0]
    )


@pytest.mark.usefixtures("tiny_buckets")
def test_corrected_result_reopens_and_geocodes_project_and_closing_keeps_location(
    tmp_path, outputs, deliver
):
    def read_geocoded_permits() -> list[tuple]:
        return collect_sorted_tuples(
            outputs.permits().read().filter("x IS NOT NULL"), "base_id", "geocoded_at"
        )

    final_inspection = {"permit_no": "A", "code": "F", "result": "P"}
    tables = {
        "assoc_permit": [{"base_id": 1, "permit_no": "A"}],
        "inspection": [final_inspection],
        "inspection_type": INSPECTION_TYPES,
    }
    input_dir = write_town(tmp_path / "in", **tables)
    PendingList(outputs, input_dir).locate(RUN_AT)
    assert read_geocoded_permits() == [(2, RUN_AT), (6, RUN_AT)]

    deliver(
        locate=True,
        inspection=[(1, final_inspection, final_inspection | {"result": "D"})],
    )
    after_reopening = read_geocoded_permits()
    assert after_reopening[0][0] == 1 and after_reopening[1:] == [
        (2, RUN_AT),
        (6, RUN_AT),
    ]
    deliver(locate=True, inspection=[(2, None, final_inspection)])
    assert read_geocoded_permits() == after_reopening and (
        1,
    ) not in collect_sorted_tuples(outputs.keyed("open_projects").read())


def test_handles_out_of_order_delete_and_permit_updates_from_other_jobs(
    spark, tmp_path, outputs, deliver
):
    input_dir = write_town(tmp_path / "in")
    master = {"base_id": 5, "issue_date": RECENT}
    deliver(master_permit=[(2, master, None)])
    deliver(master_permit=[(1, None, master), (3, None, master)])
    permits = run_geocoding(spark, input_dir, outputs.folder, RUN_AT)
    assert collect_sorted_tuples(permits.filter("x IS NOT NULL"), "base_id") == [
        (1,),
        (2,),
        (5,),
        (6,),
    ]
    assert collect_sorted_tuples(PendingList(outputs, input_dir).read(), "base_id") == [
        (3,),
        (4,),
    ]
    with pytest.raises(ValueError, match="cutoff_year=2014"):
        PendingList(outputs, input_dir, EligibilityRules(cutoff_year=2020))


def test_batch_writes_only_changed_rows_and_deduplicates_change_ids(
    tmp_path, outputs, deliver, settings
):
    def read_last_written_ids(table_name: str) -> list[int]:
        return sorted(
            pq.read_table(outputs.keyed(table_name).folders()[-1])[
                "base_id"
            ].to_pylist()
        )

    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    masters = make_open_master_permits(*range(5))
    write_input(
        tmp_path / "in", base_permit=map(permit, range(5)), master_permit=masters[:4]
    )
    issue_date_change = (1, masters[0], masters[0] | {"issue_date": RUN_AT})
    void_date_change = (2, masters[1], masters[1] | {"void_date": RUN_AT})
    deliver(
        master_permit=[
            issue_date_change,
            void_date_change,
            (3, None, masters[2]),
            (4, None, masters[4]),
            (4, None, masters[4]),
        ]
    )
    assert read_last_written_ids("counts/projects") == [1, 2, 4]
    assert (
        read_last_written_ids("open_projects")
        == read_last_written_ids("pending")
        == [1, 4]
    )
    assert collect_sorted_tuples(outputs.keyed("pending").read(), "base_id") == [
        (0,),
        (2,),
        (3,),
        (4,),
    ]

    deliver(
        master_permit=[
            (4, None, masters[4]),
            (5, masters[4], None),
            (6, masters[2], None),
        ]
    )
    assert read_last_written_ids("pending") == [4]
    assert collect_sorted_tuples(outputs.keyed("pending").read(), "base_id") == [
        (0,),
        (2,),
        (3,),
    ]
    assert collect_sorted_tuples(
        outputs.keyed("counts/projects").read(), "base_id", "n_masters"
    ) == [(0, 1), (1, 1), (2, 1), (3, 1)]


def test_counts_can_be_bootstrapped_from_supplied_history(spark, tmp_path, outputs):
    input_dir = write_input(
        tmp_path / "in",
        base_permit=[permit(1), permit(2)],
        master_permit=make_open_master_permits(1),
    )
    history = [
        make_df(
            spark, table, make_open_master_permits(2) if table is MASTER_PERMIT else []
        )
        for table in STATUS_TABLES
    ]
    assert collect_sorted_tuples(
        PendingList(outputs, input_dir, history=history).read(), "base_id"
    ) == [(2,)]
