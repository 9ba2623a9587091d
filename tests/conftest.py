import os
from pathlib import Path

import pytest

from lotline.plans.outputs import Outputs
from lotline.session import build_session
from lotline.sources import keyed
from tests.geometry_oracle import GeometryOracle
from tests.odd_rows import write_edge_case_input


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.driver.memory": "3g",
        # The optimizing JIT compiler and concurrent GC cost more than they save on thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        # A time zone with daylight saving time exposes local timestamps that are wrongly treated as instants.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def geometry(spark) -> GeometryOracle:
    return GeometryOracle(spark)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, object]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_input(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def outputs(spark, tmp_path) -> Outputs:
    return Outputs(spark, str(tmp_path / "out"))


@pytest.fixture
def tiny_buckets(monkeypatch):
    """Lower the bucket limits so that small keyed tables use the same layout as large ones."""
    monkeypatch.setattr(keyed, "BUCKET_BYTES", 100)
    monkeypatch.setattr(keyed, "MAX_BUCKETS", 4)
