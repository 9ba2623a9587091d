"""Queries that load, measure, validate and repair the parcel layer."""

from pyspark.sql import DataFrame, SparkSession

from lotline.geometry import adjacency, centroids, crossings, overlay, simplify
from lotline.geometry.ground import load_footprints
from lotline.geometry.shapes import load_polygons, parse_shapes
from lotline.plans import loads, map_exports
from lotline.sources.schemas import PARCEL_SHAPE, PARCEL_TRACING
from lotline.sources.scratch import new_scratch_path
from lotline.sources.tables import read_table, read_tables


def parcel_shape_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the parcel layer as typed geometry and return each shape's status, size and bounds."""
    return loads.load_parcel_shapes(
        read_table(spark, input_dir, PARCEL_SHAPE), new_scratch_path(spark)
    )


def parcel_centroids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the parcel lookup table: the centroid of the union of each parcel's shapes."""
    return centroids.parcel_centroids(_read_ground(spark, input_dir)).select(
        "pin", "x", "y"
    )


def parcel_directory(spark: SparkSession, input_dir: str) -> DataFrame:
    """Export the parcel lookup table sorted by pin and read it back."""
    return map_exports.publish_parcel_directory(
        read_table(spark, input_dir, PARCEL_SHAPE), new_scratch_path(spark)
    )


def parcel_union_areas(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each parcel's union area and the sum of its individual shape areas."""
    return centroids.parcel_areas(_read_polygons(spark, input_dir)).select(
        "pin", "n_shapes", "union_area", "summed_area"
    )


def parcel_dissolved_outlines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Dissolve the shapes into a clean layer with one geometry per parcel."""
    return map_exports.publish_dissolved_parcels(
        read_table(spark, input_dir, PARCEL_SHAPE), new_scratch_path(spark)
    )


def parcel_interior_points(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return an interior point for each parcel and whether the parcel contains its centroid."""
    return overlay.interior_points(_read_ground(spark, input_dir))


def parcel_overlaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find pairs of overlapping parcels and their overlap area."""
    return overlay.parcel_overlaps(_read_ground(spark, input_dir))


def parcel_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find pairs of parcels that share a boundary line."""
    return adjacency.parcel_neighbours(_read_polygons(spark, input_dir))


def parcel_blocks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group adjacent parcels into blocks bounded by roads."""
    return adjacency.parcel_blocks(_read_polygons(spark, input_dir))


def crossing_shapes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find self-intersecting shapes."""
    return crossings.find_self_intersecting_shapes(_read_polygons(spark, input_dir))


def parcel_shape_repair(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all shapes after repairing truncated, unclosed and self-intersecting rings and closing slivers."""
    return map_exports.publish_repaired_shapes(
        read_table(spark, input_dir, PARCEL_SHAPE), new_scratch_path(spark)
    )


def traced_parcel_merge(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add the hand-traced shapes missing from the parcel layer, repairing and aligning both sets."""
    shapes, tracings = read_tables(spark, input_dir, PARCEL_SHAPE, PARCEL_TRACING)
    return map_exports.publish_merged_tracings(
        shapes, tracings, new_scratch_path(spark)
    )


def simplified_shapes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Simplify shapes for display with a tolerance of one map unit."""
    return simplify.simplify_shapes(
        parse_shapes(read_table(spark, input_dir, PARCEL_SHAPE))
    )


def _read_polygons(spark: SparkSession, input_dir: str) -> DataFrame:
    return load_polygons(read_table(spark, input_dir, PARCEL_SHAPE))


def _read_ground(spark: SparkSession, input_dir: str) -> DataFrame:
    return load_footprints(read_table(spark, input_dir, PARCEL_SHAPE))
