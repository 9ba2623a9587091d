"""Export and publish map layers."""

from pyspark.sql import DataFrame

from lotline.functions.points import is_valid_point
from lotline.geometry.centroids import parcel_centroids
from lotline.geometry.dissolve import dissolve_parcels
from lotline.geometry.ground import load_footprints
from lotline.geometry.repair import repair_layers, repair_shapes
from lotline.plans.outputs import Outputs
from lotline.sources.scratch import materialize, scratch_scope

TILE_SIZE = 100_000


def export_permit_tiles(
    permits: DataFrame, output_dir: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Publish geocoded permits as JSON Lines partitioned by map tile, and return the published rows.

    Each export creates a new version of `permit_tiles`, so no stale tiles remain. Dense tiles are
    split across several tasks, and sparse tiles are written as a single file.
    """
    spark = permits.sparkSession
    partition_cols = ["tile_x", "tile_y"]
    features = permits.filter(is_valid_point()).selectExpr(
        "base_id",
        *(
            f"CAST(floor({axis} / {tile_size:d}) AS INT) AS tile_{axis}"
            for axis in "xy"
        ),
        "x",
        "y",
        "parcel_no",
        "geocoded_address",
    )
    export = Outputs(spark, output_dir).publication("permit_tiles")
    part = export.new_part()
    features.hint("rebalance", *partition_cols).write.partitionBy(*partition_cols).json(
        export.folder_of(part), ignoreNullFields=False
    )
    export.publish([part])
    return (
        spark.read.schema(features.schema)
        .json(export.folder_of(part), mode="FAILFAST")
        .select(*features.columns)
    )


def publish_parcel_directory(shapes: DataFrame, output_dir: str) -> DataFrame:
    """Publish the centroids sorted by pin as `parcel_directory`, and return the published table.

    Files are range-partitioned by pin, so queries on a pin or district prefix can skip unrelated files.
    """
    with scratch_scope(shapes.sparkSession):
        centroids = materialize(
            parcel_centroids(load_footprints(shapes)).select("pin", "x", "y")
        )
        return (
            Outputs(shapes.sparkSession, output_dir)
            .table("parcel_directory")
            .replace(centroids.orderBy("pin"))
        )


def publish_dissolved_parcels(shapes: DataFrame, output_dir: str) -> DataFrame:
    """Publish one outline per parcel as `parcel_outlines`, and return the published table."""
    with scratch_scope(shapes.sparkSession):
        outlines = dissolve_parcels(load_footprints(shapes))
        return (
            Outputs(shapes.sparkSession, output_dir)
            .table("parcel_outlines")
            .replace(outlines)
        )


def publish_repaired_shapes(shapes: DataFrame, output_dir: str) -> DataFrame:
    """Publish `repaired_shapes`, a drop-in replacement for `parcel_shape`, and return the published table."""
    with scratch_scope(shapes.sparkSession):
        return (
            Outputs(shapes.sparkSession, output_dir)
            .table("repaired_shapes")
            .replace(repair_shapes(shapes))
        )


def publish_merged_tracings(
    shapes: DataFrame, tracings: DataFrame, output_dir: str
) -> DataFrame:
    """Repair map shapes and tracings together, publish them as `merged_shapes`, and return the published table."""
    with scratch_scope(shapes.sparkSession):
        merged = repair_layers(parcel_shape=shapes, parcel_tracing=tracings)
        return (
            Outputs(shapes.sparkSession, output_dir)
            .table("merged_shapes")
            .replace(merged)
        )
