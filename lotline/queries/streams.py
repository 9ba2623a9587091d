"""Queries that replay an archived feed through a streaming job and return its final output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lotline.plans.live_backlog import LiveBacklog
from lotline.plans.outputs import Outputs
from lotline.plans.site_layer import SiteLayer
from lotline.queries.geocoding import ALERT_RECIPIENT, RERUN_AT, RUN_AT
from lotline.sources import schemas
from lotline.sources.scratch import new_scratch_path
from lotline.sources.tables import read_table
from lotline.streaming import alerts, inspections, map_layers, permits
from lotline.streaming.feeds import replay


def geocode_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Geocode each permit in the edit feed and return the updated permit table."""
    outputs, archive = _prepare_outputs_and_feed(spark, input_dir, schemas.PERMIT_EDIT)
    replay(
        archive,
        lambda feed: permits.start_geocoding(
            spark, feed, input_dir, outputs.folder, RUN_AT
        ),
    )
    return (
        outputs.permits()
        .read()
        .select("base_id", *schemas.STORED_COORDINATES, *schemas.STORED_INPUTS)
    )


def stream_edit_locations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each edited permit's location based on its latest edit."""
    outputs, archive = _prepare_outputs_and_feed(spark, input_dir, schemas.PERMIT_EDIT)
    replay(
        archive,
        lambda feed: permits.start_edit_locations(
            spark, feed, input_dir, outputs.folder
        ),
    )
    edit_locations = outputs.keyed("edit_locations").read()
    return edit_locations.select(
        "base_id", "edit_id", "parcel_no", "lookup_key", "x", "y", "source", "rejected"
    )


def stream_daily_match_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return daily counts of address matches, parcel matches and late arrivals in the edit feed."""
    outputs, archive = _prepare_outputs_and_feed(spark, input_dir, schemas.PERMIT_EDIT)
    replay(
        archive,
        lambda feed: permits.start_daily_match_rates(
            spark, feed, input_dir, outputs.folder
        ),
    )
    return outputs.table("daily_match_rates").read()


def stream_edit_bursts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sessionize each permit's edits into bursts of closely spaced events."""
    outputs, archive = _prepare_outputs_and_feed(spark, input_dir, schemas.PERMIT_EDIT)
    replay(archive, lambda feed: permits.start_edit_bursts(spark, feed, outputs.folder))
    return outputs.keyed("edit_bursts").read()


def stream_permit_closures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the projects closed by inspection results, with their closure times."""
    outputs, archive = _prepare_outputs_and_feed(spark, input_dir, schemas.INSPECTION)
    replay(
        archive,
        lambda feed: inspections.start_closures(spark, feed, input_dir, outputs.folder),
    )
    return outputs.keyed("closures").read()


def stream_address_points(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the address lookup table after applying the site change feed."""
    outputs, archive = _prepare_outputs_and_feed(spark, input_dir, schemas.SITE_EDIT)
    replay(
        archive,
        lambda feed: map_layers.start_address_points(
            spark, feed, input_dir, outputs.folder
        ),
    )
    return outputs.keyed("address_points").read()


def stream_site_relocations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the permit table after re-geocoding up-to-date permits whose address point changed in the site feed."""
    outputs, archive = _prepare_outputs_and_feed(spark, input_dir, schemas.SITE_EDIT)
    replay(
        archive,
        lambda feed: map_layers.start_address_points(
            spark, feed, input_dir, outputs.folder
        ),
        2,
    )
    SiteLayer(outputs, input_dir).relocate(RERUN_AT)
    return (
        outputs.permits()
        .read()
        .select("base_id", *schemas.STORED_COORDINATES, *schemas.STORED_INPUTS)
    )


def stream_parcel_centroids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the parcel lookup table incrementally as shapes arrive."""
    outputs, archive = _prepare_outputs_and_feed(spark, input_dir, schemas.PARCEL_SHAPE)
    replay(
        archive,
        lambda feed: map_layers.start_parcel_centroids(spark, feed, outputs.folder),
    )
    return outputs.keyed("parcel_centroids").read().select("pin", "x", "y", "n_shapes")


def stream_backlog_alerts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the emails added to the outbox by the permit desks' backlog checks."""
    outputs, archive = _prepare_outputs_and_feed(
        spark, input_dir, schemas.BACKLOG_CHECK
    )
    replay(
        archive,
        lambda feed: alerts.start_backlog_alerts(
            spark, feed, input_dir, outputs.folder
        ),
    )
    return (
        outputs.table("outbox")
        .read()
        .exceptAll(read_table(spark, input_dir, schemas.OUTBOX))
    )


def stream_live_backlog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Track the backlog per morning and afternoon slot as edits arrive, and report which slots queued an email."""
    outputs, archive = _prepare_outputs_and_feed(spark, input_dir, schemas.PERMIT_EDIT)
    start_query = partial(
        alerts.start_live_backlog,
        spark,
        input_dir=input_dir,
        output_dir=outputs.folder,
        recipient=ALERT_RECIPIENT,
    )
    replay(archive, start_query, order="received_at")
    LiveBacklog(outputs, input_dir, ALERT_RECIPIENT).finish_day()
    return outputs.keyed("backlog_slots").read().drop("recipient")


def _prepare_outputs_and_feed(
    spark: SparkSession, input_dir: str, feed: schemas.TableSchema
) -> tuple[Outputs, DataFrame]:
    return Outputs(spark, new_scratch_path(spark)), read_table(spark, input_dir, feed)
