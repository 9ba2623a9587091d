"""Generate a small input dataset by randomly sampling edge-case values. All data is synthetic."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import box_ring_wkt, polygon_wkt, ring_wkt, write_input

HOUSE_NUMBERS = [
    "10",
    "12",
    "14",
    "16",
    "18",
    "20",
    "22",
    "13",
    "012",
    "12 ",
    "12A",
    "12\n",
    "",
    " ",
    None,
]
DIRECTIONS = [None] * 12 + ["", " ", "N", " N ", "n", "NORTH", "\t"]
STREETS = ["OAK ST"] * 14 + [
    "ELM RD",
    "oak st",
    "OAK STREET",
    "OAK  ST ",
    "ÓAK ST",
    "OAK\xa0ST",
    "OK😀 ST",
]
STREETS += ["O\N{COMBINING ACUTE ACCENT}AK ST", "", None]
STREETS += [
    "14 N OAK ST APT 2",
    " 16  OAK ST #",
    "18 APT #4",
    "20 N",
    'say "hi",\r\nback\\slash %N %0A',
]
CITIES = ["TOWN"] * 12 + ["town", "TOWN ", "T" * 55, "T" * 50, "", None]
ZIPS = ["32001"] * 12 + ["32002", "99999", " 32001", "", "  ", None]
PINS = [f"P-{number}" for number in range(12)] + [
    "RIGHT-OF-WAY",
    "p1",
    "P-1 ",
    "",
    " ",
    "-",
    None,
]
EDGE_CASE_COORDINATES = [
    None,
    0.0,
    -0.0,
    0.4,
    0.5,
    2.5,
    -2.5,
    2147483647.4,
    2147483647.5,
    3e9,
    math.nan,
    math.inf,
]
DATES = [
    None,
    datetime(1900, 1, 1),
    datetime(2014, 12, 31, 23, 59, 59, 999999),
    datetime(2015, 1, 1),
]
DATES += [
    datetime(2016, 3, 1),
    datetime(2020, 1, 31, 12),
    datetime(2020, 3, 8, 2, 30),
    datetime(2105, 1, 1),
]
PERMIT_NUMBERS = [f"A{number}" for number in range(60)] + ["a1", "A2 ", "", None]
INSPECTION_CODES = ["F", "F", "f", "F ", "K", "U", "N", "?", None]
INVALID_SHAPES = [
    None,
    "",
    "POLYGON EMPTY",
    "POINT (1 2)",
    "POLYGON ((1 1, 9 1, 9 9",
    "POLYGON ((1 1, 9 1, 9 9, 1 9))",
]
INVALID_PAYLOADS = [
    None,
    "",
    "null",
    "7",
    "[]",
    '{"x": "east"}',
    '{"x": 1',
    '{"y": true}',
    '{"x": 1} {"x": 2}',
    "{}",
]

# Start on the night of the DST transition, when the test session's time zone skips from 02:00 to 03:00.
FEED_START = datetime(2025, 3, 9, 1)


def write_edge_case_input(input_dir: Path, seed: int = 0) -> str:
    generator = _RandomRowGenerator(seed)
    choice = generator.choice
    return write_input(
        input_dir,
        base_permit=[generator.stored_permit(base_id) for base_id in range(-5, 145)],
        master_permit=generator.with_repeats(
            generator.lifetime() | {"co_date": generator.closing()} for _ in range(150)
        ),
        assoc_permit=generator.with_repeats(
            generator.lifetime() | {"permit_no": choice(PERMIT_NUMBERS)}
            for _ in range(150)
        ),
        inspection=generator.with_repeats(
            generator.inspection(request_id) for request_id in range(300)
        ),
        inspection_type=[
            {"code": code, "is_final": is_final, "kind": kind}
            for code, is_final, kind in (
                ("F", 1, 2),
                ("K", 1, 1),
                ("U", 1, None),
                ("N", 0, 2),
                ("f", None, 2),
            )
        ],
        address_site=[
            {"object_id": object_id, **generator.site()} for object_id in range(120)
        ],
        parcel_shape=[
            {"shape_id": shape_id, "pin": choice(PINS), "wkt": generator.shape()}
            for shape_id in range(50)
        ],
        permit_edit=generator.with_repeats(
            {
                "edit_id": edit_id,
                "base_id": generator.project(),
                **generator.address(),
                **generator.times(),
            }
            for edit_id in range(200)
        ),
        site_edit=generator.with_repeats(
            generator.site_edit(edit_id) for edit_id in range(120)
        ),
        backlog_check=generator.with_repeats(
            generator.backlog_check(check_id) for check_id in range(120)
        ),
        outbox=[{"recipient": "a", "slot": datetime(2025, 3, 9, 7)}] * 2
        + [{"recipient": "b"}, {"subject": "Hello"}],
        error_log=generator.with_repeats(generator.failure() for _ in range(40)),
    )


class _RandomRowGenerator(random.Random):
    def with_repeats(self, rows) -> list[dict]:
        rows = list(rows)
        rows += self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows

    def project(self) -> int:
        return 7 if self.random() < 0.3 else self.randrange(-5, 155)

    def closing(self) -> datetime | None:
        return self.choice(DATES) if self.random() < 0.2 else None

    def lifetime(self) -> dict:
        return {
            "base_id": self.project(),
            "issue_date": self.choice(DATES),
            "void_date": self.closing(),
        }

    def one_of_each(self, values_by_column: dict[str, list]) -> dict:
        return {
            column: self.choice(values) for column, values in values_by_column.items()
        }

    def coordinate(self) -> float | None:
        return (
            self.choice(EDGE_CASE_COORDINATES)
            if self.random() < 0.15
            else 50.0 * self.randrange(-8, 12)
        )

    def address(self) -> dict:
        values_by_column = {
            "addr_number": HOUSE_NUMBERS,
            "pre_dir": DIRECTIONS,
            "street": STREETS,
            "post_dir": DIRECTIONS,
        }
        values_by_column |= {
            "city": CITIES,
            "zip": ZIPS,
            "parcel_no": [*PINS, "p 2", "P1", "P-99"],
        }
        return self.one_of_each(values_by_column)

    def stored_permit(self, base_id: int) -> dict:
        address = self.address()
        return {
            "base_id": base_id,
            **address,
            **{
                column: self.coordinate()
                for column in (
                    "x",
                    "y",
                    "address_x",
                    "address_y",
                    "parcel_x",
                    "parcel_y",
                )
            },
            "geocoded_parcel": self.choice(
                [address["parcel_no"]] * 3 + [f"{address['parcel_no']} ".lower(), None]
            ),
            "geocoded_address": "{addr_number}-{street}-{city}{zip}".format(**address),
            "geocoded_at": self.choice(DATES),
        }

    def site(self) -> dict:
        values_by_column = {
            "house": HOUSE_NUMBERS,
            "unit": [None] * 8 + [" ", "N", "B", "B "],
            "pre_dir": DIRECTIONS,
        }
        values_by_column |= {
            "street": STREETS[:18],
            "suffix_dir": DIRECTIONS[:15],
            "community": CITIES,
            "zip": ZIPS,
        }
        return self.one_of_each(values_by_column) | {
            axis: self.coordinate() for axis in "xy"
        }

    def inspection(self, request_id: int) -> dict:
        values_by_column = {
            "request_id": [request_id, None],
            "permit_no": [*PERMIT_NUMBERS, "Z"],
            "code": INSPECTION_CODES,
        }
        values_by_column |= {
            "result": ["A", "P", "D", "a", "P ", None],
            "inspected_at": DATES,
        }
        return self.one_of_each(values_by_column)

    def shape(self) -> str | None:
        x, y = (100 * self.randrange(-4, 5) for _ in "xy")
        return self.choice(
            [
                *[polygon_wkt(box_ring_wkt(x, y, x + 100, y + 100))] * 3,
                polygon_wkt(
                    box_ring_wkt(x, y, x + 300, y + 300),
                    box_ring_wkt(x + 100, y + 100, x + 200, y + 200),
                ).lower(),
                polygon_wkt(
                    ring_wkt((x, y), (x, y + 200), (x, y + 200), (x + 300, y + 50))
                ),
                f" MULTIPOLYGON(({box_ring_wkt(x, y, x + 100, y + 100)}),\n({box_ring_wkt(x + 50, y + 50, x + 200, y + 100)})) ",
                polygon_wkt(ring_wkt((x, y), (x + 100, y), (x + 30, y))),
                self.choice(INVALID_SHAPES),
            ]
        )

    def times(self) -> dict:
        edited_at = FEED_START + timedelta(
            minutes=5 * self.randrange(40), days=self.choice([0, 0, 1])
        )
        return {
            "edited_at": edited_at,
            "received_at": edited_at + timedelta(minutes=self.choice([0, 60, 61])),
        }

    def site_edit(self, edit_id: int) -> dict:
        site = {
            column: value
            for column, value in self.site().items()
            if value not in (math.nan, math.inf)
        }
        return {
            "edit_id": edit_id,
            "object_id": self.randrange(80, 130),
            "edit_kind": self.choice(
                ["upsert"] * 5 + ["delete", "delete", "UPSERT", None]
            ),
            "payload": (
                self.choice(INVALID_PAYLOADS)
                if self.random() < 0.3
                else json.dumps(site | {"note": [1]})
            ),
            **self.times(),
        }

    def backlog_check(self, check_id: int) -> dict:
        offset = self.choice(
            [
                timedelta(0),
                timedelta(minutes=30),
                timedelta(minutes=30, microseconds=-1),
            ]
        )
        return {
            "check_id": check_id,
            "recipient": self.choice(["a", "A", "b", "", None]),
            "run_at": datetime(2025, 3, self.choice([8, 9]), self.choice([6, 7, 14]))
            + offset,
            "backlog": self.choice([None, 0, 1, 49, 50]),
        }

    def failure(self) -> dict:
        values_by_column = {
            "application": ["app", "App", "", None],
            "error_source": ["db", None],
            "query_text": ["q", " ", None],
        }
        values_by_column |= {
            "error_message": ["row 1 of 22", "row 333 of 4", "٣", None],
            "logged_at": DATES[2:],
        }
        return self.one_of_each(values_by_column)
