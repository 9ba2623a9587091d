"""Ingestion of external data into typed, published tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lotline.geometry.shapes import describe_shapes, parse_shapes, quarantined_shapes
from lotline.operators.audits import profile_columns
from lotline.operators.partitioning import union_all
from lotline.plans.outputs import Outputs
from lotline.session import map_concurrently
from lotline.sources.delimited import read_csv
from lotline.sources.schemas import MAP_TABLES, PERMIT_TABLES, TableSchema
from lotline.sources.scratch import materialize, scratch_scope
from lotline.sources.tables import SourceError, read_table, table_path


def load_snapshot(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Copy the seven source tables unchanged into the `snapshot` publication and return its manifest.

    The snapshot is published only after all tables are copied and their keys validated. It has the same
    directory layout as `input_dir`, so later runs can use it as their input. The manifest profiles every
    column of the copied tables and is stored alongside them.
    """
    snapshot = Outputs(spark, output_dir).publication("snapshot")
    part = snapshot.new_part()
    folder = snapshot.folder_of(part)
    profiles = map_concurrently(
        spark,
        partial(_copy_table, spark, input_dir, folder),
        PERMIT_TABLES + MAP_TABLES,
    )
    manifest = union_all(profiles)
    manifest.write.parquet(f"{folder}/manifest.parquet")
    snapshot.publish([part])
    return spark.read.schema(manifest.schema).parquet(f"{folder}/manifest.parquet")


def _copy_table(
    spark: SparkSession, input_dir: str, folder: str, table: TableSchema
) -> DataFrame:
    read_table(spark, input_dir, table).write.parquet(table_path(folder, table))
    copied_rows = spark.read.schema(table.ddl).parquet(table_path(folder, table))
    for column in table.required:
        if not copied_rows.filter(f"{column} IS NULL").isEmpty():
            raise SourceError(table.name, f"{column} is NULL in some row")
    if table.unique and (
        duplicate := copied_rows.groupBy(table.unique)
        .count()
        .filter("count > 1")
        .first()
    ):
        raise SourceError(
            table.name, f"{table.unique} {duplicate[table.unique]} is repeated"
        )
    return profile_columns(copied_rows).selectExpr(f"'{table.name}' AS table_name", "*")


def load_parcel_shapes(shapes: DataFrame, output_dir: str) -> DataFrame:
    """Parse `parcel_shape` rows, then publish and return the per-shape `shape_report`.

    Parsed shapes are published as `parcel_geometry` and unparseable ones as `shape_quarantine`.
    """
    outputs = Outputs(shapes.sparkSession, output_dir)
    with scratch_scope(outputs.spark):
        parsed = materialize(parse_shapes(shapes))
        outputs.keyed("shape_quarantine").replace(quarantined_shapes(parsed))
        outputs.table("parcel_geometry").replace(
            parsed.filter("status = 'ok'").select("shape_id", "pin", "shape")
        )
        return outputs.table("shape_report").replace(describe_shapes(parsed))


def load_csv(
    spark: SparkSession, csv_dir: str, output_dir: str, table: TableSchema
) -> DataFrame:
    """Publish a directory of CSV files under the table's name and return the published table.

    Rows that do not match the schema are published as `<table>_csv_quarantine`.
    """
    outputs = Outputs(spark, output_dir)
    with scratch_scope(spark):
        valid_rows, malformed_rows = read_csv(spark, csv_dir, table)
        outputs.table(f"{table.name}_csv_quarantine").replace(malformed_rows)
        return outputs.table(table.name).replace(valid_rows)
