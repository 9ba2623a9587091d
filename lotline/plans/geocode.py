"""Geocoding jobs over directories of Parquet tables, and their reports.

Every job starts from the permit table published in `output_dir` if there is one, so that jobs do not overwrite
each other's results. `from_published=False` starts from the table in `input_dir` instead. Jobs always use the
current map, including the edits that have been merged in `output_dir`.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lotline.geometry.centroids import parcel_centroids
from lotline.geometry.ground import load_footprints
from lotline.operators.addresses import get_keyed_sites
from lotline.operators.bloom import possibly_matching
from lotline.operators.eligibility import PENDING_COLUMNS, with_lookup_key
from lotline.operators.locations import (
    apply_changes,
    build_change_set,
    changed_permits,
    is_located,
    resolve_locations,
)
from lotline.operators.partitioning import rows_matching, skew_join
from lotline.operators.proposals import propose_locations
from lotline.operators.recovery import repair_parcel_numbers
from lotline.operators.rejects import permit_rejects
from lotline.operators.run_reports import unresolved_permits
from lotline.plans.lookups import Geocoding, Lookups
from lotline.plans.outputs import Outputs
from lotline.plans.standing import MaterializedLookups
from lotline.rules import DEFAULT_RULES, EligibilityRules
from lotline.sources.schemas import BASE_PERMIT
from lotline.sources.scratch import materialize, scratch_scope
from lotline.sources.tables import MapLayers, read_table


def run_geocoding(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_at: datetime | None = None,
    rules: EligibilityRules = DEFAULT_RULES,
    from_published: bool | None = None,
) -> DataFrame:
    """Geocode all pending permits, then publish and return the updated permit table.

    Invalid rows go to the error table without stopping the run. Any other failure is also logged there,
    and fails the run without modifying the published table.

    Args:
        run_at: the local timestamp to record on geocoded permits and errors; defaults to now.
        rules: the eligibility rules, including the cutoff year.
        from_published: whether to start from the published table and upsert only the changed rows.
    """
    run_at = run_at or datetime.now()
    outputs = Outputs(spark, output_dir)
    permits = outputs.permits()
    errors = outputs.errors(run_at)
    with errors.logging_failure(), scratch_scope(spark):
        pending = MaterializedLookups(outputs, input_dir, rules).pending_permits(
            from_published
        )
        is_incremental = outputs.continues_published(from_published)
        pending = materialize(
            pending if is_incremental else pending.select(*PENDING_COLUMNS)
        )
        geocoding = Geocoding.of_permits(
            pending.select(*PENDING_COLUMNS), outputs.starting_layers(input_dir)
        ).stored()
        errors.record(geocoding.rejects)
        if is_incremental:
            permits.upsert(
                changed_permits(
                    pending.select(*BASE_PERMIT.columns), geocoding.changes, run_at
                )
            )
        else:
            source_permits = read_table(spark, input_dir, BASE_PERMIT)
            permits.replace(
                apply_changes(source_permits, geocoding.changes, run_at).drop("updated")
            )
    return permits.read()


def publish_in_buckets(
    spark: SparkSession, input_dir: str, output_dir: str, min_buckets: int
) -> None:
    """Publish the permit table, unchanged, bucketed by `base_id` into at least `min_buckets` buckets.

    Later runs and merges then shuffle only the permits that they process. Large tables are always bucketed when
    published, so use this for a table that is still small, or to compact its upserts.
    """
    outputs = Outputs(spark, output_dir)
    permits = outputs.permits()
    permits.replace_in_buckets(
        outputs.starting_permits(input_dir), min_buckets, **permits.notes
    )


def run_backfill(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_at: datetime | None = None,
    from_published: bool | None = None,
) -> DataFrame:
    """Re-geocode every permit, including closed and up-to-date ones, and publish the table with an `updated` flag."""
    run_at = run_at or datetime.now()
    outputs = Outputs(spark, output_dir)
    errors = outputs.errors(run_at)
    with errors.logging_failure(), scratch_scope(spark):
        base_permits = outputs.starting_permits(input_dir, from_published)
        lookups = Lookups.of_map(outputs.starting_layers(input_dir))
        keyed_permits = with_lookup_key(base_permits).select(*PENDING_COLUMNS)
        resolved = materialize(
            resolve_locations(keyed_permits, lookups.addresses, lookups.centroids)
        )
        errors.record(permit_rejects(resolved))
        return outputs.permits().replace(
            apply_changes(base_permits, build_change_set(resolved), run_at)
        )


def stage_change_set(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    rules: EligibilityRules = DEFAULT_RULES,
    from_published: bool | None = None,
) -> DataFrame:
    """Perform a dry run: publish a run's updates as the `change_set` table without applying them."""
    outputs = Outputs(spark, output_dir)
    with scratch_scope(spark):
        pending = MaterializedLookups(outputs, input_dir, rules).pending_permits(
            from_published
        )
        pending, layers = materialize(
            pending.select(*PENDING_COLUMNS)
        ), outputs.starting_layers(input_dir)
        return outputs.table("change_set").replace(
            Geocoding.of_permits(pending, layers).changes
        )


def publish_unresolved_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    rules: EligibilityRules = DEFAULT_RULES,
    from_published: bool | None = None,
) -> DataFrame:
    """Publish `unresolved` for clerks to review: the permits that cannot be geocoded, with the reasons."""
    outputs = Outputs(spark, output_dir)
    with scratch_scope(spark):
        pending = MaterializedLookups(outputs, input_dir, rules).pending_permits(
            from_published
        )
        pending, layers = materialize(
            pending.select(*PENDING_COLUMNS, "city")
        ), outputs.starting_layers(input_dir)
        lookups = Lookups.for_permits(layers, pending)
        resolved = resolve_locations(pending, lookups.addresses, lookups.centroids)
        report = unresolved_permits(
            resolved, layers.address_site, lookups.polygons, lookups.ground
        )
        return outputs.table("unresolved").replace(report)


def publish_proposals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    rules: EligibilityRules = DEFAULT_RULES,
    from_published: bool | None = None,
) -> DataFrame:
    """Publish `proposals`: the best candidate location for each permit that cannot be geocoded."""
    outputs = Outputs(spark, output_dir)
    with scratch_scope(spark):
        pending = materialize(
            MaterializedLookups(outputs, input_dir, rules).pending_permits(
                from_published
            )
        )
        layers = outputs.starting_layers(input_dir)
        unresolved = Geocoding.of_permits(
            pending.select(*PENDING_COLUMNS), layers
        ).resolved.filter(~is_located())
        permits = materialize(
            pending.select(*BASE_PERMIT.columns).join(
                unresolved, "base_id", "left_semi"
            )
        )
        repaired_pins = materialize(repair_parcel_numbers(permits, layers.parcel_shape))
        centroids = parcel_centroids(
            load_footprints(rows_matching(layers.parcel_shape, repaired_pins, "pin"))
        )
        proposals = propose_locations(
            permits, layers.address_site, skew_join(repaired_pins, centroids, "pin")
        )
        return outputs.table("proposals").replace(proposals)


def publish_map_extract(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    rules: EligibilityRules = DEFAULT_RULES,
) -> MapLayers:
    """Publish the sites and parcel shapes referenced by pending permits under `extract/`, and return them.

    Those permits geocode the same against the extract as against the full map, so it is enough to clear the backlog.
    """
    outputs = Outputs(spark, output_dir)
    with scratch_scope(spark):
        pending = MaterializedLookups(outputs, input_dir, rules).pending_permits()
        pending_keys = materialize(pending.selectExpr("lookup_key", "parcel_no AS pin"))
        layers = outputs.starting_layers(input_dir)

        def publish_layer(name: str, df: DataFrame, join_key: str) -> DataFrame:
            candidates = possibly_matching(df, pending_keys, join_key)
            return outputs.table(f"extract/{name}").replace(
                rows_matching(candidates, pending_keys, join_key)
            )

        sites = publish_layer(
            "address_site", get_keyed_sites(layers.address_site), "lookup_key"
        )
        return MapLayers(
            sites, publish_layer("parcel_shape", layers.parcel_shape, "pin")
        )
