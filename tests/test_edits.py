"""Tests for change feed merges and the derived address history. The invalid payloads are synthetic."""

from datetime import datetime, timedelta
from lotline.operators.history import address_history
from lotline.plans.merges import merge_permit_feed, merge_site_feed
from lotline.plans.outputs import Outputs
from lotline.sources.schemas import BASE_PERMIT, PERMIT_EDIT, SITE_EDIT
from tests.support import (
    RUN_AT,
    collect_by_key,
    make_df,
    permit,
    make_permit_edit,
    site,
    collect_sorted_tuples,
    write_input,
)

REJECTION_REASON_BY_PAYLOAD = {
    "{}": None,
    ' {"x": 1, "y": -2.5e3, "X": "east", "extra": [1]}\n': None,
    '{"x": null}': None,
    None: "missing_payload",
    "": "malformed_json",
    '{"x": 1': "malformed_json",
    "{'x': 1}": "malformed_json",
    '{"x": NaN}': "malformed_json",
    "{} {}": "malformed_json",
    "{}, {}": "malformed_json",
    "{}] [": "malformed_json",
    "null": "not_an_object",
    "[{}]": "not_an_object",
    '{"x": "1"}': "bad_coordinate",
    '{"y": false}': "bad_coordinate",
}


def site_edit(
    edit_id: int, object_id: int, edit_kind: str | None, payload: str | None
) -> dict:
    timestamps = {"edited_at": RUN_AT, "received_at": RUN_AT}
    return {
        "edit_id": edit_id,
        "object_id": object_id,
        "edit_kind": edit_kind,
        "payload": payload,
        **timestamps,
    }


def at_hour_offset(hours: float) -> datetime:
    return RUN_AT + timedelta(hours=hours)


def test_repeated_site_merge_quarantines_invalid_edits_once(spark, tmp_path):
    edits = [
        site_edit(1, 1, "delete", "ignored"),
        site_edit(2, 2, "upsert", '{"street": " ELM\\n", "x": 5}'),
        *[site_edit(3, 2, "DELETE", None)] * 2,
    ]
    input_dir = write_input(
        tmp_path / "in", address_site=[site(1), site(2), site(3)], site_edit=edits
    )
    outputs = Outputs(spark, str(tmp_path / "out"))
    for _ in range(2):
        merged = collect_sorted_tuples(
            merge_site_feed(spark, input_dir, outputs.folder),
            "object_id",
            "house",
            "street",
            "x",
            "edit_id",
        )
        assert merged == [(2, None, " ELM\n", 5, 2), (3, "12", "OAK", 10, None)]
        assert collect_sorted_tuples(
            outputs.keyed("site_edit_quarantine").read(), "edit_id", "reason"
        ) == [(3, "unknown_kind")]


def test_permit_merge_is_idempotent(spark, tmp_path):
    edits = [
        make_permit_edit(2, 1, at_hour_offset(0), city="OLD"),
        make_permit_edit(1, 1, at_hour_offset(1), city=None),
        make_permit_edit(3, 9, at_hour_offset(0)),
    ]
    input_dir = write_input(
        tmp_path / "in", base_permit=[permit(1, x=5.0), permit(2)], permit_edit=edits
    )
    for from_published in (False, True):
        merged_df = merge_permit_feed(
            spark, input_dir, str(tmp_path / "out"), from_published
        )
        actual = collect_by_key(merged_df, "base_id", "city", "x", "edit_id")
        assert actual == {
            1: (None, 5, 1),
            2: ("TOWN", None, None),
            9: ("TOWN", None, 3),
        }


def test_history_versioning_handles_time_gaps_and_timestamp_ties(spark):
    states = [
        (0, "P1"),
        (0.1, "P2"),
        (1, "P2"),
        (2, "P2"),
        (5, None),
        (5, "P1"),
        (7, "P1"),
    ]
    edits = [
        make_permit_edit(edit_id, 1, at_hour_offset(hours), parcel_no=parcel)
        for edit_id, (hours, parcel) in enumerate(states)
    ]
    history_df = address_history(
        make_df(spark, BASE_PERMIT, [permit(1)]),
        make_df(spark, PERMIT_EDIT, edits[::-1] * 2),
    )
    assert collect_sorted_tuples(
        history_df, "version_no", "parcel_no", "valid_from", "valid_to"
    ) == [
        (1, "P1", None, at_hour_offset(0.1)),
        (2, "P2", at_hour_offset(0.1), at_hour_offset(5)),
        (3, None, at_hour_offset(5), at_hour_offset(5)),
        (4, "P1", at_hour_offset(5), None),
    ]
