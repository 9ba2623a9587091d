"""Tests for the physical plan properties that the jobs need in order to scale."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.geometry.centroids import parcel_centroids
from lotline.geometry.ground import build_parcel_footprints
from lotline.geometry.shapes import parse_shapes, split_polygons
from lotline.operators.addresses import address_points
from lotline.operators.eligibility import pending_permits
from lotline.operators.locations import (
    apply_changes,
    build_change_set,
    resolve_locations,
)
from lotline.operators.pairing import block_join
from lotline.operators.partitioning import skew_join
from lotline.sources.schemas import PERMIT_EDIT
from lotline.sources.tables import MapLayers, PermitTables, read_table
from tests.support import RUN_AT


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_geocoding_plan_needs_no_python_udf_cross_join_or_broadcast(
    spark, settings, sample_dir
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    permit_tables = PermitTables.read(spark, sample_dir)
    layers = MapLayers.read(spark, sample_dir)
    centroids = parcel_centroids(
        build_parcel_footprints(split_polygons(parse_shapes(layers.parcel_shape)))
    )
    resolved = resolve_locations(
        pending_permits(permit_tables), address_points(layers.address_site), centroids
    )
    plan = get_physical_plan(
        apply_changes(permit_tables.base_permit, build_change_set(resolved), RUN_AT)
    )
    assert not [
        node
        for node in ("Python", "Cartesian", "Broadcast", "SinglePartition")
        if node in plan
    ]


def test_inspection_scan_uses_predicate_pushdown_and_column_pruning(
    spark, settings, sample_dir
):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_physical_plan(pending_permits(PermitTables.read(spark, sample_dir)))
    (scan,) = (line for line in plan.splitlines() if "/inspection.parquet" in line)
    assert (
        "In(result, [A,P])" in scan
        and "ReadSchema: struct<permit_no:string,code:string,result:string>" in scan
    )


def test_skewed_join_key_is_split_between_aggregations_on_same_key(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(100_000, numPartitions=8).selectExpr(
        "IF(id % 20 = 0, id, 0) AS key", "id"
    )
    lookup_df = spark.range(1000).groupBy(F.expr("id DIV 2 AS key")).count()
    totals_df = (
        skew_join(skewed_df, lookup_df, "key", "left")
        .groupBy("key")
        .agg(F.sum("id"), F.sum("count"))
    )
    assert len(totals_df.collect()) == 5000
    assert "skew=true" in get_physical_plan(totals_df)


def test_block_join_distributes_skewed_key_across_all_partitions(spark):
    skewed_df = spark.range(2000).selectExpr("IF(id < 1500, 0, id) AS key", "id")
    pairs_df = block_join(
        skewed_df, skewed_df.withColumnRenamed("id", "other"), ["key"]
    )
    partition_sizes = [
        size for _, size in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 1500**2 + 500
        and len(partition_sizes) == 8
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_mismatched_join_key_types_raise_error(spark):
    with pytest.raises(TypeError, match="id"):
        skew_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), "id")
