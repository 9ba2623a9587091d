"""Streaming jobs that consume the clerks' `permit_edit` feed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotline.geometry.centroids import parcel_centroids
from lotline.geometry.ground import load_footprints
from lotline.operators.addresses import address_points
from lotline.operators.bursts import edit_bursts, edit_slots, rebuild_bursts
from lotline.operators.eligibility import (
    PENDING_COLUMNS,
    stale_permits,
    with_lookup_key,
)
from lotline.operators.entry_quality import aggregate_daily_totals, edit_tallies
from lotline.operators.locations import changed_permits, resolve_locations
from lotline.plans.outputs import Outputs
from lotline.plans.standing import MaterializedLookups
from lotline.rules import DEFAULT_RULES, EligibilityRules
from lotline.sources.keyed import KeyedTable
from lotline.sources.schemas import BASE_PERMIT, PERMIT_EDIT
from lotline.sources.scratch import materialize, materialize_if_any
from lotline.sources.tables import read_table
from lotline.streaming.feeds import Feed


def start_geocoding(
    spark: SparkSession,
    feed: Feed,
    input_dir: str,
    output_dir: str,
    run_at: datetime | None = None,
    rules: EligibilityRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Geocode permits as they appear in the feed, and upsert them into the published permit table.

    Only the feed's `base_id` is used, so it also accepts files of new master or associated permits.
    Each batch evaluates its permits against the current tables, so order does not matter and a replay
    finds nothing stale. A rejected row is logged once. `run_at` defaults to each batch's processing time.

    A batch reads only the buckets of the permit table and the materialized lookups that contain its keys.
    If none of its permits is stale, it reads nothing else and publishes nothing.
    """
    outputs = Outputs(spark, output_dir)
    outputs.built_once(
        BASE_PERMIT.name, lambda: read_table(spark, input_dir, BASE_PERMIT)
    )
    lookups = MaterializedLookups(outputs, input_dir, rules)

    def process_batch(base_ids_df: DataFrame, _batch_id: int) -> None:
        batch_time = run_at or datetime.now()
        permits_table = outputs.permits()
        stale_df = materialize_if_any(stale_permits(permits_table.look_up(base_ids_df)))
        if stale_df is None:
            return
        geocoding = lookups.locate(stale_df.select(*PENDING_COLUMNS), only_open=True)
        outputs.errors(batch_time).record_new(geocoding.rejects)
        if not geocoding.changes.isEmpty():
            permits_table.upsert(
                changed_permits(
                    stale_df.select(*BASE_PERMIT.columns), geocoding.changes, batch_time
                )
            )

    return feed.start(feed.read(spark, PERMIT_EDIT).select("base_id"), process_batch)


def start_edit_locations(
    spark: SparkSession, feed: Feed, input_dir: str, output_dir: str
) -> StreamingQuery:
    """Maintain `edit_locations`: the location of each edited permit according to its latest edit.

    The state store holds the latest edit per permit, so a late-arriving edit never replaces a newer one.
    """
    outputs = Outputs(spark, output_dir)
    address_lookup = _get_or_build_address_lookup(outputs, input_dir)
    centroid_lookup = outputs.built_once(
        "centroid_lookup",
        lambda: parcel_centroids(
            load_footprints(outputs.starting_layers(input_dir).parcel_shape)
        ),
    )
    latest_edits_df = (
        with_lookup_key(feed.read(spark, PERMIT_EDIT))
        .groupBy("base_id")
        .agg(F.expr("max(struct(edited_at, edit_id, parcel_no, lookup_key)) AS edit"))
        .select("base_id", "edit.*")
    )

    def process_batch(edits_df: DataFrame, _batch_id: int) -> None:
        centroids_df = centroid_lookup.look_up(
            edits_df.withColumnRenamed("parcel_no", "pin")
        )
        outputs.keyed("edit_locations").upsert(
            resolve_locations(edits_df, address_lookup.look_up(edits_df), centroids_df)
        )

    return feed.start(latest_edits_df, process_batch)


def start_daily_match_rates(
    spark: SparkSession, feed: Feed, input_dir: str, output_dir: str
) -> StreamingQuery:
    """Maintain `daily_match_rates`: daily counts of edits that match a known address or parcel, and of late edits.

    Each edit's flags are upserted by its ID, and the affected days are re-aggregated from them. Neither a
    redelivery nor a replay, even from a new checkpoint, can therefore double-count an edit.
    """
    outputs = Outputs(spark, output_dir)
    pin_lookup = outputs.built_once(
        "pin_lookup",
        lambda: outputs.starting_layers(input_dir)
        .parcel_shape.selectExpr("pin AS parcel_no")
        .distinct(),
    )
    address_lookup = _get_or_build_address_lookup(outputs, input_dir)

    def process_batch(edits_df: DataFrame, _batch_id: int) -> None:
        flags_table = outputs.keyed("edit_tallies")
        target = outputs.table("daily_match_rates")
        lookup_dfs = address_lookup.look_up(
            with_lookup_key(edits_df)
        ), pin_lookup.look_up(edits_df)
        flags_df = materialize(edit_tallies(edits_df.distinct(), *lookup_dfs))
        flags_table.upsert(flags_df)
        totals_df = aggregate_daily_totals(flags_table.look_up(flags_df))
        target.replace(
            totals_df.union(target.read().join(totals_df, "edit_day", "left_anti"))
            if target.exists
            else totals_df
        )

    return feed.start(feed.read(spark, PERMIT_EDIT), process_batch)


def start_edit_bursts(
    spark: SparkSession, feed: Feed, output_dir: str
) -> StreamingQuery:
    """Maintain `edit_bursts`: one row per session of closely spaced edits to a permit, including open sessions.

    A session window could only emit a burst after a watermark had ruled out later arrivals. Instead, the
    bursts around the new edits are rebuilt from their time slots, so a late edit can still merge two bursts.
    """
    outputs = Outputs(spark, output_dir)

    def process_batch(changed_slots_df: DataFrame, _batch_id: int) -> None:
        slots_table = outputs.keyed("edit_slots")
        target = outputs.keyed("edit_bursts")
        slots_table.upsert(changed_slots_df)
        existing_df = (
            target.look_up(changed_slots_df)
            if target.exists
            else edit_bursts(changed_slots_df.limit(0))
        )
        bursts_df = rebuild_bursts(
            existing_df, slots_table.look_up(changed_slots_df), changed_slots_df
        )
        target.upsert(bursts_df, remove_where="last_at IS NULL")

    return feed.start(edit_slots(feed.read(spark, PERMIT_EDIT)), process_batch)


def _get_or_build_address_lookup(outputs: Outputs, input_dir: str) -> KeyedTable:
    """Return the address lookup, built on the job's first start so that all batches see the same map snapshot."""
    return outputs.built_once(
        "address_lookup",
        lambda: address_points(outputs.starting_layers(input_dir).address_site),
    )
