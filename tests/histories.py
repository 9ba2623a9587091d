"""Synthetic permit histories in which a few projects share a small pool of permit numbers."""

import random
from datetime import datetime
from pathlib import Path

from tests.support import RECENT, permit, get_sorted_sql_column, write_input

INSPECTION_TYPES = [{"code": "F", "is_final": 1, "kind": 2}]


def make_random_row(rng: random.Random, table: str) -> dict:
    permit_no = rng.choice([None, "blanket", "blanket", *"ABCDEFGHIJKL"])
    if table == "inspection":
        return {
            "permit_no": permit_no,
            "code": rng.choice("FFX"),
            "result": rng.choice("APD"),
        }
    row = {
        "base_id": rng.randrange(44),
        "issue_date": rng.choice([RECENT, RECENT, datetime(2010, 1, 1), None]),
    }
    row["void_date"] = rng.choice([None, None, None, RECENT])
    return row | (
        {"permit_no": permit_no}
        if table == "assoc_permit"
        else {"co_date": rng.choice([None] * 4 + [RECENT])}
    )


def query_open_projects(folder: Path, **tables: list[dict]) -> list[tuple]:
    """Write the input tables and return the open project IDs from a full recomputation."""
    write_input(
        folder,
        base_permit=map(permit, range(44)),
        **{"inspection_type": INSPECTION_TYPES} | tables
    )
    return [
        (base_id,)
        for base_id in get_sorted_sql_column(str(folder), "open_permits", "base_id")
    ]
