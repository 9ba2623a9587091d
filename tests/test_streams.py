"""Tests for streaming jobs with late-arriving data, restarts and replayed batches."""

import json
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from lotline.operators.bursts import edit_bursts, edit_slots
from lotline.plans.geocode import run_backfill, run_geocoding
from lotline.plans.merges import merge_permit_feed
from lotline.sources import schemas
from lotline.streaming import permits
from tests.support import RUN_AT, make_df, make_permit_edit, site, collect_sorted_tuples


def at_minute_offset(minutes: int) -> datetime:
    return RUN_AT + timedelta(minutes=minutes)


def test_edit_session_can_span_multiple_days(spark):
    minute_offsets = [0, 30, *range(1000, 4000, 10), 4001, 5325, 5335, 5346]
    edits_df = make_df(
        spark,
        schemas.PERMIT_EDIT,
        [
            make_permit_edit(offset, 1, at_minute_offset(offset))
            for offset in minute_offsets
        ],
    )
    actual = collect_sorted_tuples(
        edit_bursts(edit_slots(edits_df)), "last_edit_id", "n_edits"
    )
    assert actual == [(0, 1), (30, 1), (3990, 300), (4001, 1), (5335, 2), (5346, 1)]
