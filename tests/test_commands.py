"""End-to-end tests for the database and feed CLI commands."""

from lotline.cli import main
from lotline.sources.schemas import SHAPE_EDIT, STATUS_TABLES
from tests.support import box_ring_wkt, make_df, polygon_wkt, collect_sorted_tuples
from tests.town import write_town


def test_streaming_jobs_share_output_directory(spark, tmp_path, outputs):
    def run_stream(name: str, *extra_args: str) -> None:
        main(
            [
                f"follow-{name}",
                *io_args,
                f"--feed={tmp_path}/{name}",
                f"--checkpoint={tmp_path}/{name} state",
                *extra_args,
            ]
        )

    io_args = [f"--input={write_town(tmp_path / 'in')}", f"--output={outputs.folder}"]
    for feed in ("backlog", *(f"status/{table.name}" for table in STATUS_TABLES)):
        (tmp_path / feed).mkdir(parents=True)
    new_parcel = {
        "shape_id": 9,
        "version": 1,
        "pin": "P9",
        "wkt": polygon_wkt(box_ring_wkt(0, 0, 4, 4)),
    }
    make_df(spark, SHAPE_EDIT, [new_parcel]).write.parquet(f"{tmp_path}/parcels")

    main(["bucket-permits", *io_args, "--buckets=2"])
    run_stream("status")
    run_stream("parcels")
    run_stream("backlog", "--recipient=desk")
    assert collect_sorted_tuples(outputs.keyed("pending").read(), "base_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (6,),
    ]
    assert collect_sorted_tuples(
        outputs.keyed("backlog_permits").read().filter("winner.unresolved"), "base_id"
    ) == [(4,)]
