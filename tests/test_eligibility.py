from datetime import date, datetime
from itertools import combinations, product

from lotline.operators.eligibility import (
    limit_to_first_batch,
    open_permits,
    pending_permits,
)
from lotline.operators.timeline import open_permits_by_month
from lotline.rules import EligibilityRules
from lotline.sources.tables import PermitTables
from tests.support import (
    RECENT,
    collect_by_key,
    make_open_master_permits,
    permit,
    collect_sorted_tuples,
    write_input,
)

OLD = datetime(2014, 12, 31, 23, 59)
INSPECTION_TYPES = [
    {"code": "final", "is_final": 1, "kind": 2},
    {"code": "interim", "is_final": 0, "kind": 2},
    {"code": "exempt", "is_final": 1, "kind": 1},
    {"code": "no_kind", "is_final": 1, "kind": None},
]
INSPECTIONS = [
    {"permit_no": "passed", "code": "final", "result": "P", "request_id": 1},
    {"permit_no": "passed_without_id", "code": "final", "result": "A"},
    {"permit_no": "not_passed", "code": "final", "result": "D", "request_id": 2},
    *(
        {"permit_no": "not_passed", "code": code, "result": "A"}
        for code in ("interim", "exempt", "no_kind")
    ),
]
NEW = {"issue_date": RECENT}
VOID = {"issue_date": RECENT, "void_date": RECENT}

# Each case is (master permits, associated permits, expected pending status).
ELIGIBILITY_CASES = {
    "first day after the cutoff": ([{"issue_date": datetime(2015, 1, 1)}], [], True),
    "last day of the cutoff year": ([{"issue_date": OLD}], [], False),
    "associated permit alone": ([], [NEW], True),
    "no permits": ([], [], False),
    "old master outranks a recent associate": ([{"issue_date": OLD}], [NEW], False),
    "undated master takes the associate's date": ([{}], [NEW], True),
    "both undated": ([{}], [{}], False),
    "void master": ([VOID], [NEW], False),
    "occupied": ([NEW | {"co_date": RECENT}], [NEW], False),
    "only associate is void": ([NEW], [VOID], False),
    "only associate passed its final": ([NEW], [NEW | {"permit_no": "passed"}], False),
    "a final without a request id closes too": (
        [NEW],
        [NEW | {"permit_no": "passed_without_id"}],
        False,
    ),
    "one of three associates passed": (
        [NEW],
        [NEW | {"permit_no": "passed"}, NEW, NEW],
        True,
    ),
    "inspections that close nothing": (
        [NEW],
        [NEW | {"permit_no": "not_passed"}],
        True,
    ),
    "one void and one open master": ([VOID, NEW], [], True),
}


def make_permit_tables(
    spark, folder, projects, inspections=INSPECTIONS
) -> PermitTables:
    input_dir = write_input(
        folder,
        base_permit=[permit(base_id) for base_id in range(len(projects))],
        master_permit=[
            row | {"base_id": base_id}
            for base_id, project in enumerate(projects)
            for row in project[0]
        ],
        assoc_permit=[
            row | {"base_id": base_id}
            for base_id, project in enumerate(projects)
            for row in project[1]
        ],
        inspection=inspections,
        inspection_type=INSPECTION_TYPES,
    )
    return PermitTables.read(spark, input_dir)


def test_pending_permits_match_eligibility_cases(spark, tmp_path):
    tables = make_permit_tables(spark, tmp_path, list(ELIGIBILITY_CASES.values()))
    pending = collect_by_key(pending_permits(tables), "base_id", "parcel_no")
    actual = {
        name: base_id in pending for base_id, name in enumerate(ELIGIBILITY_CASES)
    }
    assert actual == {
        name: expected for name, (_, _, expected) in ELIGIBILITY_CASES.items()
    }


def test_open_permits_match_pairwise_join_for_all_row_combinations(spark, tmp_path):
    def make_row_subsets(recent_date: datetime) -> list[tuple[dict, ...]]:
        states = [
            {"issue_date": issued_at, "void_date": voided_at}
            for issued_at in (None, OLD, recent_date)
            for voided_at in (None, OLD)
        ]
        return [
            rows
            for size in range(len(states) + 1)
            for rows in combinations(states, size)
        ]

    projects = list(
        product(make_row_subsets(RECENT), make_row_subsets(datetime(2020, 1, 1)))
    )
    expected = {}
    for base_id, (masters, assocs) in enumerate(projects):
        for master, assoc in product(masters or [{}], assocs or [{}]):
            issued_at = master.get("issue_date") or assoc.get("issue_date") or OLD
            if issued_at > expected.get(base_id, OLD) and not (
                master.get("void_date") or assoc.get("void_date")
            ):
                expected[base_id] = issued_at
    assert (
        collect_by_key(
            open_permits(make_permit_tables(spark, tmp_path, projects)),
            "base_id",
            "issued_at",
        )
        == expected
    )


def test_eligibility_rules_are_configurable(spark, tmp_path):
    projects = [
        ([{"issue_date": OLD}], []),
        ([NEW], [{"permit_no": "passed"}]),
        ([NEW], [{"permit_no": "not_passed"}]),
    ]
    tables = make_permit_tables(spark, tmp_path, projects)
    assert collect_sorted_tuples(pending_permits(tables), "base_id") == [(2,)]
    rules = EligibilityRules(cutoff_year=2013, passing_results=("A",), exempt_kind=2)
    assert collect_sorted_tuples(pending_permits(tables, rules), "base_id") == [
        (0,),
        (1,),
    ]


def test_first_batch_selects_lowest_ids(spark, tmp_path):
    input_dir = write_input(
        tmp_path,
        base_permit=map(permit, (9, 2, 7, 4)),
        master_permit=make_open_master_permits(9, 7, 4, 4),
    )
    assert collect_sorted_tuples(
        limit_to_first_batch(pending_permits(PermitTables.read(spark, input_dir)), 2),
        "base_id",
    ) == [(4,), (7,)]


def test_monthly_counts_track_project_closing_and_reopening(spark, tmp_path):
    assocs = [
        {"permit_no": "first", "issue_date": datetime(2016, 1, 31)},
        {"issue_date": datetime(2016, 4, 1)},
    ]
    final_inspection = {
        "permit_no": "first",
        "code": "final",
        "result": "A",
        "inspected_at": datetime(2016, 3, 1),
    }
    tables = make_permit_tables(spark, tmp_path, [([], assocs)], [final_inspection])
    counts = [
        row[1:]
        for row in collect_sorted_tuples(
            open_permits_by_month(tables, date(2016, 1, 1), date(2016, 5, 1))
        )
    ]
    assert counts == [(0, 0, 0), (1, 1, 0), (1, 0, 0), (0, 0, 1), (1, 1, 0)]
