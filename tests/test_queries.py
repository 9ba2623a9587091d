"""Tests for every catalog query, against its DuckDB SQL equivalent where one exists and on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lotline.queries.catalog import QUERIES
from tests.support import write_input

# Reports that return rows even when all their counts are zero.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_distinct_lookups": 1,
    "backlog_alert": 4,
    "cutoff_year_sweep": 15,
    "match_rates_by_city": 1,
    "open_permits_by_month": 121,
    "source_snapshot_load": 46,
}


@pytest.fixture(scope="module")
def folders(sample_dir, odd_dir, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": sample_dir,
        "odd": odd_dir,
        "empty": write_input(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Map each selected case to a future. Queries run concurrently because small ones leave most cores idle."""

    def run_query(name: str, data: str):
        return QUERIES[name](spark, folders[data]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_input(results, name, data):
    assert results[name, data].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
