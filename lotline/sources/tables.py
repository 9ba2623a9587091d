"""Schema-validated reads of an input directory, which holds one `<table>.parquet` file or directory per table."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lotline.session import map_concurrently
from lotline.sources.files import Folder
from lotline.sources.schemas import BASE_PERMIT, MAP_TABLES, PERMIT_TABLES, TableSchema


class SourceError(Exception):
    """An input table is missing or does not match its declared schema."""

    def __init__(self, table: str, message: str):
        super().__init__(f"{table}: {message}")
        self.table = table


def table_path(folder: str, table: TableSchema) -> str:
    """Return the path of a table within an input directory."""
    return f"{folder}/{table.name}.parquet"


def read_table(spark: SparkSession, folder: str, table: TableSchema) -> DataFrame:
    """Read a table's declared columns, failing if one is missing or has the wrong type.

    By default Spark would read a missing column as NULL, which would silently reopen closed permits
    or make geocoded ones stale.
    """
    return _read_with_schema_check(spark, table, [table_path(folder, table)])


def read_tables(
    spark: SparkSession, folder: str, *tables: TableSchema
) -> list[DataFrame]:
    """Read several tables with `read_table`, validating their schemas concurrently."""
    return map_concurrently(spark, partial(read_table, spark, folder), tables)


def fingerprint_tables(spark: SparkSession, folder: str, *tables: TableSchema) -> str:
    """Return a fingerprint that changes when any of the tables' files change; see `Folder.edition`."""
    return " ".join(
        Folder(spark, table_path(folder, table)).edition() for table in tables
    )


def list_files(spark: SparkSession, folder: str, table: TableSchema) -> DataFrame:
    """List a table's data files without opening them: `path`, `length`, `modified_at` and `source` (table name)."""
    path = table_path(folder, table)
    try:
        files_df = spark.read.load(path, format="binaryFile")
    except AnalysisException as error:
        raise SourceError(table.name, f"cannot list {path}") from error
    return files_df.selectExpr(
        "path", "length", "modificationTime AS modified_at", f"'{table.name}' AS source"
    )


def read_files(
    spark: SparkSession, folder: str, table: TableSchema, paths: Sequence[str]
) -> DataFrame:
    """Read a possibly empty subset of the paths from `list_files`, validating the schema like `read_table`."""
    if not paths:
        return spark.read.schema(table.ddl).parquet()
    base_path = Folder(spark, table_path(folder, table)).full_path()
    return _read_with_schema_check(
        spark, table, paths, **({} if base_path in paths else {"basePath": base_path})
    )


def _read_with_schema_check(
    spark: SparkSession, table: TableSchema, paths: Sequence[str], **options: str
) -> DataFrame:
    try:
        actual_types = dict(spark.read.options(**options).parquet(*paths).dtypes)
    except AnalysisException as error:
        raise SourceError(table.name, f"cannot read {paths[0]}") from error
    mismatches = [
        f"column {column} is {actual_types.get(column, 'missing')}, expected {expected_type}"
        for column, expected_type in table.columns.items()
        if actual_types.get(column) != expected_type
    ]
    if mismatches:
        raise SourceError(table.name, "; ".join(mismatches))
    return spark.read.options(**options).schema(table.ddl).parquet(*paths)


@dataclass(frozen=True)
class PermitTables:
    """The five source tables from the permit office."""

    base_permit: DataFrame
    master_permit: DataFrame
    assoc_permit: DataFrame
    inspection: DataFrame
    inspection_type: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        """Read the tables from an input directory."""
        return cls(*read_tables(spark, folder, *PERMIT_TABLES))

    def with_permits(self, permits_df: DataFrame) -> Self:
        """Return a copy with `base_permit` replaced by another version, such as a published one."""
        return replace(self, base_permit=permits_df.select(*BASE_PERMIT.columns))


@dataclass(frozen=True)
class MapLayers:
    """The two source tables from the map office."""

    address_site: DataFrame
    parcel_shape: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        """Read the tables from an input directory."""
        return cls(*read_tables(spark, folder, *MAP_TABLES))
