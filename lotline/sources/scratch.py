"""Intermediate tables, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lotline.session import is_local
from lotline.sources.files import TemporaryFolder

_scratch_scope: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def new_scratch_path(spark: SparkSession) -> str:
    """Return an unused path that is cleaned up with the enclosing `scratch_scope`, or else on application exit."""
    folder = _scratch_scope.get() or _get_application_folder(spark, _shared_root(spark))
    return f"{folder.path}/{uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Eagerly write the rows to scratch storage and return a scan of them, in `spark` or their own session.

    Unlike with `checkpoint()`, downstream plans can prune columns and use the table's actual size.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_if_any(rows: DataFrame) -> DataFrame | None:
    """Materialize the rows, returning None if there are none so that the caller can skip downstream planning."""
    materialized_df = materialize(rows)
    return None if materialized_df.isEmpty() else materialized_df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit."""
    folder = TemporaryFolder(spark, _shared_root(spark))
    token = _scratch_scope.set(folder)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        folder.remove()


@cache
def _get_application_folder(spark: SparkSession, root: str) -> TemporaryFolder:
    return TemporaryFolder(spark, root)


def _shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()
