"""Queries for the geocoding job, its variants and its reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.operators import map_changes, run_reports
from lotline.operators.addresses import get_keyed_sites
from lotline.operators.eligibility import PENDING_COLUMNS, open_permits
from lotline.plans import geocode
from lotline.plans.address_layer import relocate_after_map_edits
from lotline.plans.backlog import check_backlog
from lotline.plans.database import load_databases, load_tables, run_database_geocoding
from lotline.plans.lookups import Geocoding, Lookups
from lotline.plans.map_exports import export_permit_tiles
from lotline.plans.merges import merge_permit_feed
from lotline.plans.outputs import Outputs
from lotline.plans.passes import ResumableRun
from lotline.sources.database import embedded_database
from lotline.sources.database_reads import fetch_map, fetch_pending
from lotline.sources.schemas import (
    BASE_PERMIT,
    PERMIT_TABLES,
    STORED_COORDINATES,
    STORED_INPUTS,
)
from lotline.sources.scratch import materialize, new_scratch_path
from lotline.sources.tables import MapLayers, PermitTables, read_table

RUN_AT = datetime(2025, 1, 1, 7, 10)
RERUN_AT = datetime(2025, 5, 1, 7, 10)
CHECK_TIMES = [
    RUN_AT.replace(hour=hour, minute=minute)
    for hour, minute in ((7, 10), (7, 20), (7, 30), (14, 0))
]
ALERT_RECIPIENT = "desk-00000@permits.example"
MIN_BUCKETS = 8


def geocode_run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Geocode all pending permits and return the updated permit table."""
    return geocode.run_geocoding(spark, input_dir, new_scratch_path(spark), RUN_AT)


def geocode_rejects(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the rejected permits and shapes that a geocoding run logs to the error table."""
    output_dir = new_scratch_path(spark)
    geocode.run_geocoding(spark, input_dir, output_dir, RUN_AT)
    return Outputs(spark, output_dir).errors(RUN_AT).read().drop("detail")


def geocode_resume_after_stop(spark: SparkSession, input_dir: str) -> DataFrame:
    """Interrupt a multi-pass run before its second pass is published, then resume from persisted state.

    The result shows how many times each permit was saved, and in which pass.
    """
    output_dir = new_scratch_path(spark)
    interrupted_run = ResumableRun(spark, input_dir, output_dir, RUN_AT)
    interrupted_run.publish(1, interrupted_run.stage(1))
    interrupted_run.stage(2)

    resumed_run = ResumableRun(spark, input_dir, output_dir, RUN_AT)
    permits = resumed_run.finish().select("base_id", "x", "y", *STORED_INPUTS)
    saved_permits = resumed_run.saved_permits()
    save_stats = saved_permits.groupBy("base_id").agg(
        F.count("*").alias("times_saved"), F.max("pass_no").alias("pass_no")
    )
    return permits.join(save_stats, "base_id", "left").fillna(0, "times_saved")


def geocode_rerun_after_edits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the permit table after the scheduled cycle: geocode, merge permit edits, geocode again."""
    return _run_edit_and_rerun(spark, input_dir, new_scratch_path(spark))


def geocode_bucketed_rerun(spark: SparkSession, input_dir: str) -> DataFrame:
    """Geocode, merge edits and geocode again on a bucketed permit table, without shuffling that table."""
    output_dir = new_scratch_path(spark)
    geocode.publish_in_buckets(spark, input_dir, output_dir, MIN_BUCKETS)
    return _run_edit_and_rerun(spark, input_dir, output_dir)


def geocode_database_update(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run in-place database geocoding against two embedded databases loaded from `input_dir`.

    Requires local mode because embedded databases exist only in this process. On a cluster,
    call `run_database_geocoding` with databases that the executors can reach.
    """
    with embedded_database(spark) as permit_db, embedded_database(spark) as map_db:
        load_databases(spark, input_dir, permit_db, map_db)
        run_database_geocoding(
            spark, permit_db, map_db, new_scratch_path(spark), RUN_AT
        )
        return materialize(
            permit_db.read(spark, BASE_PERMIT).select(
                "base_id", *STORED_COORDINATES, *STORED_INPUTS
            )
        )


def database_map_fetch(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fetch the sites and shapes for pending permits from embedded databases. Requires local mode."""
    with embedded_database(spark) as permit_db, embedded_database(spark) as map_db:
        load_databases(spark, input_dir, permit_db, map_db)
        return _union_map_layers(fetch_map(map_db, fetch_pending(spark, permit_db)))


def database_pending_fetch(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fetch pending permits and their stored locations, filtering in an embedded database. Requires local mode."""
    with embedded_database(spark) as permit_db:
        load_tables(spark, input_dir, permit_db, *PERMIT_TABLES)
        return fetch_pending(spark, permit_db).select(
            *PENDING_COLUMNS, *STORED_COORDINATES, *STORED_INPUTS
        )


def map_extract(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the sites and shapes referenced by pending permits, using Bloom filters on their keys."""
    return _union_map_layers(
        geocode.publish_map_extract(spark, input_dir, new_scratch_path(spark))
    )


def geocode_after_map_edits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Re-geocode permits whose address point was changed by map edits and return the permit table."""
    permits = relocate_after_map_edits(
        spark, input_dir, new_scratch_path(spark), RERUN_AT
    )
    return permits.select("base_id", *STORED_COORDINATES, *STORED_INPUTS, "updated")


def geocode_full_backfill(spark: SparkSession, input_dir: str) -> DataFrame:
    """Re-geocode every permit, open or not, and return the permit table."""
    permits = geocode.run_backfill(spark, input_dir, new_scratch_path(spark), RUN_AT)
    return permits.select("base_id", *STORED_COORDINATES, *STORED_INPUTS, "updated")


def resolved_locations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve each pending permit to its address point, falling back to its parcel centroid."""
    return _resolve_pending(spark, input_dir).select(
        *PENDING_COLUMNS, *STORED_COORDINATES, "source", "rejected"
    )


def geocode_change_set(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stage the rows that a run would write back, without modifying the permit table."""
    return geocode.stage_change_set(spark, input_dir, new_scratch_path(spark))


def unresolved_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return permits that cannot be geocoded, with the reasons their address and parcel lookups failed."""
    return geocode.publish_unresolved_report(spark, input_dir, new_scratch_path(spark))


def unresolved_proposals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return an estimated location for each unresolved permit, with the method used."""
    return geocode.publish_proposals(spark, input_dir, new_scratch_path(spark))


def backlog_alert(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run four backlog checks on the day of a geocoding run and report which ones queued an email."""
    output_dir = new_scratch_path(spark)
    geocode.run_geocoding(spark, input_dir, output_dir, RUN_AT)
    return check_backlog(spark, input_dir, output_dir, CHECK_TIMES, ALERT_RECIPIENT)


def match_rates_by_city(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute geocoding match rates per city and overall."""
    return run_reports.match_rates(_resolve_pending(spark, input_dir))


def review_sample(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sample five newly geocoded permits per city and source for manual review."""
    return run_reports.stratified_sample(_resolve_pending(spark, input_dir))


def location_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find permits that are considered up to date but would geocode differently against the current map."""
    lookups = Lookups.of_map(MapLayers.read(spark, input_dir))
    return map_changes.location_drift(
        read_table(spark, input_dir, BASE_PERMIT), lookups.addresses, lookups.centroids
    )


def permit_map_export(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run geocoding, export the open, geocoded permits as JSON Lines by map tile, and read them back."""
    output_dir = new_scratch_path(spark)
    permits = geocode.run_geocoding(spark, input_dir, output_dir, RUN_AT)
    permit_tables = PermitTables.read(spark, input_dir).with_permits(permits)
    return export_permit_tiles(open_permits(permit_tables), output_dir)


def _resolve_pending(spark: SparkSession, input_dir: str) -> DataFrame:
    return Geocoding.of_pending(
        PermitTables.read(spark, input_dir), MapLayers.read(spark, input_dir)
    ).resolved


def _run_edit_and_rerun(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    geocode.run_geocoding(spark, input_dir, output_dir, RUN_AT)
    merge_permit_feed(spark, input_dir, output_dir, from_published=True)
    permits = geocode.run_geocoding(
        spark, input_dir, output_dir, RERUN_AT, from_published=True
    )
    return permits.select("base_id", "parcel_no", *STORED_COORDINATES, *STORED_INPUTS)


def _union_map_layers(layers: MapLayers) -> DataFrame:
    sites = get_keyed_sites(layers.address_site).selectExpr(
        "'address_site' AS layer",
        "object_id AS record_id",
        "lookup_key AS match_key",
        "x",
        "y",
    )
    shapes = layers.parcel_shape.selectExpr(
        "'parcel_shape' AS layer", "shape_id AS record_id", "pin AS match_key", "wkt"
    )
    return sites.unionByName(shapes, allowMissingColumns=True)
