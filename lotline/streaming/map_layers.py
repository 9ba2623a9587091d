"""Streaming jobs that update the address point and parcel centroid lookup tables as the map changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lotline.geometry.growth import aggregate_measure_deltas, with_measure_deltas
from lotline.geometry.shapes import parse_shapes, quarantined_shapes, split_polygons
from lotline.operators.edits import check_site_edits
from lotline.plans.outputs import Outputs
from lotline.plans.parcel_layer import ParcelLayer
from lotline.plans.site_layer import SiteLayer
from lotline.sources.schemas import PARCEL_SHAPE, SHAPE_EDIT, SITE_EDIT
from lotline.sources.scratch import materialize
from lotline.streaming.feeds import Feed


def start_address_points(
    spark: SparkSession,
    feed: Feed,
    input_dir: str,
    output_dir: str,
    relocate: bool = False,
) -> StreamingQuery:
    """Maintain the address layer and `address_points` from the `site_edit` feed, starting from `address_site`.

    The latest edit per site wins, however late it arrives, and each batch recomputes only its sites' old and new
    keys; see `SiteLayer`. With `relocate`, every batch ends by relocating the permits at those addresses. Otherwise,
    call `SiteLayer.relocate`.
    """
    layer = SiteLayer(Outputs(spark, output_dir), input_dir)

    def process_batch(checked_edits_df: DataFrame, _batch_id: int) -> None:
        layer.apply(checked_edits_df)
        if relocate:
            layer.relocate()

    return feed.start(check_site_edits(feed.read(spark, SITE_EDIT)), process_batch)


def start_parcel_centroids(
    spark: SparkSession, feed: Feed, output_dir: str
) -> StreamingQuery:
    """Maintain `parcel_centroids` from an append-only feed of `parcel_shape` rows.

    Overlapping area must be counted once across batches, so each batch's polygons are stored in `parcel_polygons`
    with the measure deltas for the area they add. Polygons that are already stored add nothing on replay.
    """
    outputs = Outputs(spark, output_dir)

    def process_batch(shapes_df: DataFrame, _batch_id: int) -> None:
        parsed_df = materialize(parse_shapes(shapes_df.distinct()))
        outputs.keyed("shape_quarantine").upsert(quarantined_shapes(parsed_df))
        incoming_df = materialize(
            split_polygons(parsed_df.filter("status = 'ok' AND pin IS NOT NULL"))
        )
        polygons_table = outputs.keyed("parcel_polygons")
        existing_df = incoming_df.limit(0)
        new_df = incoming_df
        if polygons_table.exists:
            existing_df = materialize(polygons_table.look_up(incoming_df))
            if (
                not existing_df.select(*polygons_table.key)
                .join(incoming_df, polygons_table.key, "left_semi")
                .isEmpty()
            ):
                new_df = materialize(
                    incoming_df.join(existing_df, polygons_table.key, "left_anti")
                )
        polygons_table.upsert(with_measure_deltas(new_df, existing_df))
        outputs.keyed("parcel_centroids").upsert(
            aggregate_measure_deltas(polygons_table.look_up(incoming_df))
        )

    return feed.start(feed.read(spark, PARCEL_SHAPE), process_batch)


def start_parcel_edits(
    spark: SparkSession,
    feed: Feed,
    input_dir: str,
    output_dir: str,
    relocate: bool = False,
) -> StreamingQuery:
    """Maintain `parcel_centroids` from a feed of `SHAPE_EDIT` rows, starting from `parcel_shape`.

    An edit replaces or deletes one whole shape, so it can redraw, split, merge or remove parcels. Each batch recomputes
    only the tiles that its old or new shapes touch, and rewrites only their parcels; see `ParcelLayer`. With
    `relocate`, every batch ends by relocating the permits on those parcels. Otherwise, call `ParcelLayer.relocate`.
    """
    layer = ParcelLayer(Outputs(spark, output_dir), input_dir)

    def process_batch(edits_df: DataFrame, _batch_id: int) -> None:
        layer.apply(edits_df)
        if relocate:
            layer.relocate()

    return feed.start(feed.read(spark, SHAPE_EDIT), process_batch)
