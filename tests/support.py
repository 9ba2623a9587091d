"""Test helpers for building small tables and comparing results."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from lotline.queries.sql import build_statement
from lotline.sources import schemas
from lotline.sources.schemas import TableSchema

ALL_TABLES = (
    *schemas.PERMIT_TABLES,
    *schemas.MAP_TABLES,
    *schemas.MAP_SUPPLEMENTS,
    *schemas.FEED_TABLES,
    *schemas.LOG_TABLES,
)
RUN_AT = datetime(2025, 1, 1, 7, 10)
RECENT = datetime(2016, 6, 1)
COORDINATE_SYSTEM = dict(
    zip(
        schemas.MAP_PROJECTION.columns,
        (1, 6378137, 298.257222101, 30, 40, 20, 10, 0, 0, 1),
    )
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(table: TableSchema, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the given schema, filling omitted columns with NULL."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table: TableSchema, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def write_input(folder: Path, **rows: Iterable[dict]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty, except map_projection."""
    rows.setdefault("map_projection", [COORDINATE_SYSTEM])
    folder.mkdir(parents=True, exist_ok=True)
    for table in ALL_TABLES:
        pq.write_table(
            make_arrow_table(table, rows.pop(table.name, [])),
            folder / f"{table.name}.parquet",
        )
    assert not rows, f"unknown tables {list(rows)}"
    return str(folder)


def permit(base_id: int, **fields) -> dict:
    address = {
        "addr_number": "12",
        "street": "OAK",
        "city": "TOWN",
        "zip": "32001",
        "parcel_no": "P1",
    }
    return {"base_id": base_id, **address, **fields}


def site(
    object_id: int, x: float | None = 10.0, y: float | None = 20.0, **fields
) -> dict:
    address = {"house": "12", "street": "OAK", "community": "TOWN", "zip": "32001"}
    return {"object_id": object_id, "x": x, "y": y, **address, **fields}


def make_permit_edit(edit_id: int, base_id: int, edited_at: datetime, **fields) -> dict:
    return permit(
        base_id,
        **{
            "edit_id": edit_id,
            "edited_at": edited_at,
            "received_at": edited_at,
            **fields,
        },
    )


def make_open_master_permits(*base_ids: int) -> list[dict]:
    return [{"base_id": base_id, "issue_date": RECENT} for base_id in base_ids]


def ring_wkt(*points: tuple[float, float]) -> str:
    return "(" + ", ".join(f"{x!r} {y!r}" for x, y in (*points, points[0])) + ")"


def box_ring_wkt(x0: float, y0: float, x1: float, y1: float) -> str:
    return ring_wkt((x0, y0), (x1, y0), (x1, y1), (x0, y1))


def polygon_wkt(*rings: str) -> str:
    return f"POLYGON ({', '.join(rings)})"


def make_shape_rows(wkts_by_pin: dict[str | None, list[str | None]]) -> list[dict]:
    shapes = ((pin, wkt) for pin, wkts in wkts_by_pin.items() for wkt in wkts)
    return [
        {"shape_id": shape_id, "pin": pin, "wkt": wkt}
        for shape_id, (pin, wkt) in enumerate(shapes, start=1)
    ]


def collect_dicts(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def collect_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return _sort_rows(
        tuple(row.values()) for row in collect_dicts(rows.select(*columns or ["*"]))
    )


def collect_by_key(rows: DataFrame, key: str, *columns: str) -> dict:
    """Map each key to its column value, or to a tuple if several columns are given. Keys must be unique."""
    records = collect_dicts(rows)
    values = {
        row[key]: (
            tuple(row[name] for name in columns)
            if len(columns) > 1
            else row[columns[0]]
        )
        for row in records
    }
    assert len(values) == len(records), f"{key} is repeated"
    return values


@contextmanager
def measuring(spark: SparkSession) -> Iterator[Counter]:
    """Yield a Counter that is populated on exit with the input and shuffle write metrics of the block's stages."""
    sc = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_job_id = sc.dagScheduler().numTotalJobs()
    yield metrics
    sc.listenerBus().waitUntilEmpty()
    store = sc.statusStore()
    tracker = spark.sparkContext.statusTracker()
    stages = {}
    for job_id in range(first_job_id, sc.dagScheduler().numTotalJobs()):
        stage_ids = list(tracker.getJobInfo(job_id).stageIds)
        for stage_id in filter(tracker.getStageInfo, stage_ids):
            # Long sessions evict skipped stages first. Those moved no data, but all other stages must be present.
            with suppress(Py4JJavaError):
                stages[stage_id] = store.lastStageAttempt(stage_id)
        # A skipped stage shared by several jobs is counted by only one, so check the executed stages instead.
        status_counts = Counter(
            stages[stage_id].status().name()
            for stage_id in stage_ids
            if stage_id in stages
        )
        assert status_counts["COMPLETE"] >= store.job(job_id).numCompletedStages()
        assert status_counts["FAILED"] >= store.job(job_id).numFailedStages()
    for stage in stages.values():
        metrics.update(
            rows_read=stage.inputRecords(),
            rows_shuffled=stage.shuffleWriteRecords(),
            bytes_shuffled=stage.shuffleWriteBytes(),
        )


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            connection.read_parquet(f"{folder}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(sql).to_arrow_table()


def run_named_sql(folder: str, query_name: str) -> pa.Table:
    return run_sql(folder, build_statement(query_name))


def get_sorted_sql_column(folder: str, query_name: str, column: str) -> list:
    return sorted(run_named_sql(folder, query_name)[column].to_pylist())


def assert_matches_sql(rows: DataFrame, folder: str, query_name: str) -> None:
    assert_same_table(rows.toArrow(), run_named_sql(folder, query_name))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(
        *(
            [tuple(row.values()) for row in table.to_pylist()]
            for table in (actual, expected)
        )
    )


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance: float = 2e-6
) -> None:
    """Assert that rows match in any order. The default tolerance allows for centroids rounded to six decimals."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            _is_close(a, b, tolerance) for a, b in zip(row, expected_row)
        ), (row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def _is_close(a, b, tolerance: float) -> bool:
    if a is None or b is None or not (isinstance(a, float) or isinstance(b, float)):
        return a == b
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=tolerance) or (
        math.isnan(a) and math.isnan(b)
    )


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
