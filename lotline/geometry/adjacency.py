"""Parcel adjacency based on shared boundary edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.points import distance
from lotline.geometry.ground import build_parcel_footprints
from lotline.geometry.shapes import explode_rings, explode_edges
from lotline.geometry.stacks import (
    find_stacks,
    select_stack_representatives,
    expand_to_pin_pairs,
)
from lotline.operators.components import with_components
from lotline.operators.pairing import block_join
from lotline.operators.partitioning import skew_join
from lotline.sources.scratch import materialize

# The pin assigned to all road surfaces in the map data.
ROAD_PIN = "RIGHT-OF-WAY"

_EDGE_COLUMNS = ["x0", "y0", "x1", "y1"]


def parcel_neighbours(polygons: DataFrame) -> DataFrame:
    """Return `pin_a, pin_b, n_edges, shared_length` for parcel pairs that share edges with identical endpoints."""
    stacks = find_stacks(polygons)
    edges = materialize(
        _boundary_edges(select_stack_representatives(polygons, stacks)).distinct()
    )
    adjacent_pairs = (
        block_join(
            edges.withColumnRenamed("pin", "pin_a"),
            edges.withColumnRenamed("pin", "pin_b"),
            _EDGE_COLUMNS,
        )
        .filter("pin_a <= pin_b")
        .groupBy("pin_a", "pin_b")
        .agg(
            F.count("*").alias("n_edges"),
            F.sum(distance(*_EDGE_COLUMNS)).alias("shared_length"),
        )
    )
    return expand_to_pin_pairs(adjacent_pairs, stacks)


def parcel_blocks(polygons: DataFrame, road_pin: str = ROAD_PIN) -> DataFrame:
    """Return `pin, block_pin, n_parcels`, where a block is a connected component of adjacent non-road parcels.

    Each parcel is linked only to the smallest pin on each of its edges, so the number of links for
    stacked condominium parcels grows linearly rather than quadratically.
    """
    parcels = (
        build_parcel_footprints(polygons)
        .filter(F.col("pin") != road_pin)
        .select("pin")
        .distinct()
    )
    edges = materialize(
        _boundary_edges(skew_join(polygons, parcels, "pin", "left_semi"))
    )
    shared_edges = (
        edges.groupBy(*_EDGE_COLUMNS)
        .agg(F.min("pin").alias("first"), F.max("pin").alias("last"))
        .filter("first < last")
    )
    links = skew_join(edges, shared_edges, _EDGE_COLUMNS).select("first", "pin")
    members = materialize(with_components(parcels, "pin", links))
    blocks = members.groupBy("component").agg(
        F.min("pin").alias("block_pin"), F.count("*").alias("n_parcels")
    )
    return skew_join(members, blocks, "component").drop("component")


def _boundary_edges(polygons: DataFrame) -> DataFrame:
    return explode_edges(explode_rings(polygons.filter("pin IS NOT NULL"))).selectExpr(
        "pin",
        "least(a, b).x AS x0",
        "least(a, b).y AS y0",
        "greatest(a, b).x AS x1",
        "greatest(a, b).y AS y1",
    )
