"""Tests for per-slot backlog counts and alert queuing across job failures and idle feeds."""

from datetime import datetime

import pytest

from lotline.plans import live_backlog
from lotline.plans.live_backlog import LiveBacklog
from lotline.rules import AlertPolicy
from lotline.sources.schemas import PERMIT_EDIT
from lotline.streaming.alerts import start_live_backlog
from tests.support import (
    make_df,
    make_open_master_permits,
    make_permit_edit,
    collect_sorted_tuples,
)
from tests.town import write_town


def make_timestamp(day: int, hour: int) -> datetime:
    return datetime(2025, 3, day, hour)


def test_slots_count_edits_by_received_time_and_alerts_survive_failure(
    spark, tmp_path, outputs, monkeypatch
):
    def make_backlog() -> LiveBacklog:
        return LiveBacklog(outputs, input_dir, "desk", AlertPolicy(max_backlog=2))

    outbox_rows = [{"recipient": "desk", "slot": make_timestamp(9, 7)}]
    input_dir = write_town(
        tmp_path / "in",
        master_permit=make_open_master_permits(1, 3, 4, 77),
        outbox=outbox_rows,
    )
    unmatched_fields = {"street": "NOWHERE", "parcel_no": "P9"}
    correction = make_permit_edit(1, 3, make_timestamp(8, 7))
    make_backlog().apply(
        make_df(
            spark,
            PERMIT_EDIT,
            [correction, make_permit_edit(2, 4, make_timestamp(8, 14))],
        )
    )
    assert (
        collect_sorted_tuples(outputs.keyed("backlog_slots").read(), "slot", "backlog")
        == [(make_timestamp(8, 7), 1)]
        and make_backlog().size == 0
    )

    late_edit = make_permit_edit(
        3,
        3,
        make_timestamp(8, 6),
        received_at=make_timestamp(8, 14),
        **unmatched_fields
    )
    edits = [
        correction,
        late_edit,
        make_permit_edit(4, 77, make_timestamp(8, 14), **unmatched_fields),
        make_permit_edit(5, 5, make_timestamp(8, 15), **unmatched_fields),
    ]
    edits += [
        make_permit_edit(6, 1, make_timestamp(10, 1), **unmatched_fields),
        make_permit_edit(7, 3, make_timestamp(10, 2), **unmatched_fields),
        make_permit_edit(8, 1, make_timestamp(10, 8)),
    ]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(live_backlog, "queue_alerts", lambda *_: 1 / 0)
        make_backlog().apply(make_df(spark, PERMIT_EDIT, edits))
    make_backlog().finish_day()

    assert collect_sorted_tuples(
        outputs.keyed("backlog_slots").read(), "slot", "backlog", "due", "queued"
    ) == [
        (make_timestamp(8, 7), 1, True, True),
        (make_timestamp(8, 14), 1, True, True),
        (make_timestamp(9, 7), 1, True, False),
        (make_timestamp(9, 14), 1, True, True),
        (make_timestamp(10, 7), 3, False, False),
        (make_timestamp(10, 14), 2, True, True),
    ]
    queued_slots = [
        slot
        for (slot,) in collect_sorted_tuples(outputs.table("outbox").read(), "slot")
    ]
    assert queued_slots == [
        make_timestamp(8, 7),
        make_timestamp(8, 14),
        make_timestamp(9, 7),
        make_timestamp(9, 14),
        make_timestamp(10, 14),
    ]
