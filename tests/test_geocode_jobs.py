"""End-to-end tests for the batch jobs: reruns, failures, interruptions and alerts."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lotline.cli import main
from lotline.plans.backlog import check_backlog
from lotline.plans.geocode import run_backfill, run_geocoding, stage_change_set
from lotline.plans.map_exports import export_permit_tiles, publish_parcel_directory
from lotline.plans.merges import merge_permit_feed, merge_site_feed
from lotline.plans.passes import ResumableRun
from lotline.queries.geocoding import geocode_resume_after_stop
from lotline.sources.schemas import BASE_PERMIT, PARCEL_SHAPE
from lotline.sources.tables import SourceError
from tests.support import (
    RUN_AT,
    assert_same_rows,
    box_ring_wkt,
    collect_by_key,
    make_df,
    permit,
    make_permit_edit,
    polygon_wkt,
    make_shape_rows,
    site,
    run_named_sql,
    collect_sorted_tuples,
)
from tests.town import write_town

NEXT_RUN_AT = RUN_AT + timedelta(days=1)


def test_rerun_updates_only_stale_permits(spark, tmp_path, outputs):
    published_df = run_geocoding(
        spark, write_town(tmp_path / "a"), outputs.folder, RUN_AT
    )
    initial = collect_by_key(published_df, "base_id", "x", "geocoded_at")
    assert initial == {
        1: (10, RUN_AT),
        2: (102, RUN_AT),
        6: (10, RUN_AT),
    } | dict.fromkeys((3, 4, 5), (None, None))

    edits = [
        make_permit_edit(1, 1, RUN_AT, addr_number="14"),
        make_permit_edit(2, 6, RUN_AT, street="NOWHERE", parcel_no="P9"),
    ]
    edited_dir = write_town(
        tmp_path / "b",
        permit_edit=edits,
        address_site=[site(9, 50.0, 60.0, house="14")],
    )
    merge_permit_feed(spark, edited_dir, outputs.folder, from_published=True)
    rerun_df = run_geocoding(
        spark, edited_dir, outputs.folder, NEXT_RUN_AT, from_published=True
    )
    assert collect_by_key(rerun_df, "base_id", "x", "geocoded_at") == initial | {
        1: (50, NEXT_RUN_AT),
        4: (102, NEXT_RUN_AT),
    }


def test_later_jobs_preserve_published_locations_and_edits(spark, tmp_path, outputs):
    edits = [
        make_permit_edit(1, 1, RUN_AT, addr_number="14"),
        make_permit_edit(2, 7, RUN_AT),
    ]
    input_dir = write_town(tmp_path / "in", permit_edit=edits)
    run_geocoding(spark, input_dir, outputs.folder, RUN_AT)
    published = collect_sorted_tuples(
        merge_permit_feed(spark, input_dir, outputs.folder)
    )
    assert collect_sorted_tuples(
        stage_change_set(spark, input_dir, outputs.folder), "base_id", "x"
    ) == [(1, 102)]

    ResumableRun(spark, input_dir, outputs.folder, NEXT_RUN_AT, n_passes=1)
    assert collect_sorted_tuples(outputs.permits().read()) == published
    later_input_dir = write_town(
        tmp_path / "later",
        permit_edit=[make_permit_edit(3, 1, NEXT_RUN_AT, addr_number="20")],
    )
    merge_permit_feed(spark, later_input_dir, outputs.folder)
    result_df = ResumableRun(spark, input_dir, outputs.folder, NEXT_RUN_AT).finish()
    assert collect_by_key(result_df, "base_id", "addr_number", "geocoded_address")[
        1
    ] == ("20", "14-OAK-TOWN32001")

    backfilled = collect_by_key(
        run_backfill(spark, input_dir, outputs.folder, NEXT_RUN_AT + timedelta(1)),
        "base_id",
        "addr_number",
        "x",
    )
    assert (backfilled[1], backfilled[5], backfilled[7]) == (
        ("20", 102),
        ("12", 10),
        ("12", 10),
    )
    assert collect_sorted_tuples(
        outputs.errors(NEXT_RUN_AT + timedelta(1)).read(), "record_key", "reason"
    ) == [("4", "missing_y")]


def test_retry_logs_errors_once_and_preserves_earlier_runs(spark, tmp_path, outputs):
    input_dir = write_town(tmp_path / "in")
    for run_at in (RUN_AT, NEXT_RUN_AT, NEXT_RUN_AT):
        run_geocoding(spark, input_dir, outputs.folder, run_at)
    rejects = [("base_permit", "4", "missing_y"), ("parcel_shape", "2", "malformed")]
    logged_errors = collect_sorted_tuples(
        outputs.table("errors").read(), "run_at", "source", "record_key", "reason"
    )
    assert logged_errors == [
        (run_at, *reject) for run_at in (RUN_AT, NEXT_RUN_AT) for reject in rejects
    ]


def test_read_failure_is_logged_and_leaves_published_table_unchanged(
    spark, tmp_path, outputs
):
    input_dir = write_town(tmp_path / "in")
    published = collect_sorted_tuples(
        run_geocoding(spark, input_dir, outputs.folder, RUN_AT)
    )
    masters_path = f"{input_dir}/master_permit.parquet"
    pq.write_table(pq.read_table(masters_path).drop_columns("void_date"), masters_path)

    with pytest.raises(SourceError, match="void_date is missing"):
        run_geocoding(spark, input_dir, outputs.folder, NEXT_RUN_AT)
    ((source, reason, detail),) = collect_sorted_tuples(
        outputs.errors(NEXT_RUN_AT).read(), "source", "reason", "detail"
    )
    assert (source, reason) == (
        "master_permit",
        "read_failed",
    ) and "Traceback" in detail
    assert collect_sorted_tuples(outputs.permits().read()) == published


def test_dry_run_publishes_no_permits(spark, tmp_path, outputs):
    assert collect_sorted_tuples(
        stage_change_set(spark, write_town(tmp_path / "in"), outputs.folder), "base_id"
    ) == [(1,), (2,), (6,)]
    assert not outputs.permits().exists


def test_unpublished_pass_is_not_visible_and_reruns_on_resume(spark, tmp_path, outputs):
    input_dir = write_town(tmp_path / "in")
    interrupted_run = ResumableRun(spark, input_dir, outputs.folder, RUN_AT, n_passes=5)
    interrupted_run.publish(1, interrupted_run.stage(1))
    interrupted_run.stage(2)
    assert collect_sorted_tuples(
        outputs.permits().read().filter("x IS NOT NULL"), "base_id"
    ) == [(1,)]

    resumed_run = ResumableRun(spark, "not read again", outputs.folder, RUN_AT)
    assert resumed_run.remaining_passes == [2, 3, 4, 5]
    assert collect_sorted_tuples(resumed_run.finish()) == collect_sorted_tuples(
        run_geocoding(spark, input_dir, str(tmp_path / "plain"), RUN_AT)
    )
    assert collect_sorted_tuples(resumed_run.saved_permits(), "base_id", "pass_no") == [
        (1, 1),
        (2, 2),
        (6, 5),
    ]


def test_resumed_run_saves_each_changed_permit_once(spark, sample_dir):
    result_df = geocode_resume_after_stop(spark, sample_dir)
    permits_df = result_df.drop("times_saved", "pass_no")
    expected = run_named_sql(sample_dir, "geocode_run").select(permits_df.columns)
    assert_same_rows(
        collect_sorted_tuples(permits_df),
        (tuple(row.values()) for row in expected.to_pylist()),
    )
    changed_ids = run_named_sql(sample_dir, "geocode_change_set")["base_id"].to_pylist()
    assert collect_by_key(
        result_df.filter("times_saved > 0"), "base_id", "times_saved"
    ) == dict.fromkeys(changed_ids, 1)
    assert set(collect_sorted_tuples(result_df, "times_saved", "pass_no")) == {
        (0, None),
        (1, 1),
        (1, 2),
        (1, 3),
    }


def test_backlog_queues_one_email_per_alert_window(spark, tmp_path, outputs):
    input_dir = write_town(
        tmp_path / "in", outbox=[{"recipient": "someone else", "subject": "Hello"}]
    )
    run_geocoding(spark, input_dir, outputs.folder, RUN_AT)
    check_times = [
        RUN_AT.replace(hour=hour, minute=minute)
        for hour, minute in ((6, 59), (7, 0), (7, 29), (7, 30), (14, 29))
    ]

    def run_checks() -> list[tuple]:
        return [
            row[2:]
            for row in collect_sorted_tuples(
                check_backlog(spark, input_dir, outputs.folder, check_times, "desk")
            )
        ]

    assert run_checks() == [
        (2, False, False),
        (2, True, True),
        (2, True, False),
        (2, False, False),
        (2, True, True),
    ]
    assert not any(queued for *_, queued in run_checks())
    assert collect_sorted_tuples(outputs.table("outbox").read(), "recipient") == [
        ("desk",),
        ("desk",),
        ("someone else",),
    ]


def test_export_overwrites_all_tiles(spark, outputs):
    def export_points(*points: tuple[float, float]) -> list[tuple]:
        permits_df = make_df(
            spark,
            BASE_PERMIT,
            [permit(base_id, x=x, y=y) for base_id, (x, y) in enumerate(points)],
        )
        return collect_sorted_tuples(
            export_permit_tiles(permits_df, outputs.folder),
            "base_id",
            "tile_x",
            "tile_y",
        )

    assert export_points((5, 5), (-5, 100_000), (0, 0)) == [(0, 0, 0), (1, -1, 1)]
    assert export_points((250_000, 5)) == [(0, 2, 0)]
    (tiles_dir,) = (
        Path(path) for path in outputs.publication("permit_tiles").folders()
    )
    assert [
        str(file.parent.relative_to(tiles_dir)) for file in tiles_dir.rglob("*.json")
    ] == ["tile_x=2/tile_y=0"]


def test_parcel_directory_is_sorted_across_files(spark, settings, outputs):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    pins = [f"P{i * 37 % 101}" for i in range(101)]
    shapes_df = make_df(
        spark,
        PARCEL_SHAPE,
        make_shape_rows({pin: [polygon_wkt(box_ring_wkt(0, 0, 4, 4))] for pin in pins}),
    )
    files = sorted(publish_parcel_directory(shapes_df, outputs.folder).inputFiles())
    assert len(files) > 1 and [
        pin for file in files for pin in pq.read_table(file)["pin"].to_pylist()
    ] == sorted(pins)


def test_cli_forwards_options_to_jobs(spark, tmp_path, outputs):
    io_args = ["--input", write_town(tmp_path / "in"), "--output", outputs.folder]
    main(["run", *io_args, "--cutoff-year", "2016"])
    assert outputs.permits().read().filter("x IS NOT NULL").isEmpty()
    main(["run", *io_args, "--from-published", "--run-at", "2025-01-01T07:10"])
    assert (
        collect_by_key(outputs.permits().read(), "base_id", "geocoded_at")[1] == RUN_AT
    )
    main(
        [
            "alert",
            *io_args,
            "--run-at",
            "2025-01-01T07:10",
            "--recipient",
            "desk",
            "--subject",
            "Look",
        ]
    )
    assert collect_sorted_tuples(
        outputs.table("outbox").read(), "recipient", "subject"
    ) == [("desk", "Look")]
    main(["query", *io_args, "--name", "pending_permits"])
    assert outputs.table("queries/pending_permits").read().count() == 5
