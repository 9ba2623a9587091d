"""Reports on the outcome of a run. Each takes resolved permits that include a `city` column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.text import null_to_empty
from lotline.operators.addresses import filter_requested_sites
from lotline.operators.locations import is_located
from lotline.operators.partitioning import skew_join, top_n_per_key
from lotline.sources.scratch import materialize


def with_overall_row(city_stats: DataFrame, *total_exprs: Column) -> DataFrame:
    """Label per-city rows with `grain` "city" and append one row of `total_exprs` with `grain` "all"."""
    city_stats = materialize(city_stats)
    overall = city_stats.agg(*total_exprs).selectExpr(
        "'all' AS grain", "'' AS city", "*"
    )
    return city_stats.selectExpr("'city' AS grain", "*").unionByName(overall)


def match_rates(resolved: DataFrame) -> DataFrame:
    """Count the permits located by address, by parcel or not at all, per city and overall."""
    outcome_conditions = {
        "n_pending": "true",
        "n_address": "located AND source = 'address'",
        "n_parcel": "located AND source = 'parcel'",
        "n_rejected": "rejected",
        "n_unmatched": "NOT located AND NOT rejected",
    }
    city_counts = (
        resolved.withColumns({"city": null_to_empty("city"), "located": is_located()})
        .groupBy("city")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in outcome_conditions.items()
            )
        )
    )
    counts = with_overall_row(
        city_counts,
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in outcome_conditions),
    )
    return counts.selectExpr(
        "*", "try_divide(n_address + n_parcel, n_pending) AS saved_share"
    )


def stratified_sample(resolved: DataFrame, size: int = 5, seed: int = 0) -> DataFrame:
    """Sample `size` located permits per city and source, ordered by a seeded hash for reproducibility."""
    strata = ["city", "source"]
    located = materialize(
        resolved.filter(is_located()).select(
            null_to_empty("city").alias("city"), "source", "base_id"
        )
    )
    sampled = top_n_per_key(
        located,
        strata,
        [F.xxhash64(F.lit(seed), "base_id"), "base_id"],
        size,
        "draw_no",
    )
    stratum_sizes = located.groupBy(*strata).agg(F.expr("count(*) AS stratum_size"))
    return sampled.join(stratum_sizes, strata).select(
        *strata, "draw_no", "base_id", "stratum_size"
    )


def unresolved_permits(
    resolved: DataFrame, sites: DataFrame, polygons: DataFrame, footprints: DataFrame
) -> DataFrame:
    """Return the permits that could not be located, with the status of their address and parcel lookups."""
    unresolved = materialize(resolved.filter(~is_located()))
    addresses = (
        filter_requested_sites(sites, unresolved)
        .groupBy("lookup_key")
        .agg(F.expr("count(x) > 0 AS has_point"))
    )
    shape_pins = polygons.selectExpr("pin", "false AS is_ground").union(
        footprints.selectExpr("pin", "true")
    )
    parcels = shape_pins.groupBy(F.expr("pin AS parcel_no")).agg(
        F.bool_or("is_ground").alias("has_area")
    )
    enriched = skew_join(
        skew_join(unresolved, addresses, "lookup_key", "left"),
        parcels,
        "parcel_no",
        "left",
    )
    return enriched.selectExpr(
        "base_id",
        "city",
        "parcel_no",
        "lookup_key",
        """CASE WHEN has_point IS NULL THEN 'no_site' WHEN NOT has_point THEN 'no_point'
                WHEN address_x = 0 THEN 'zero_point' ELSE 'bad_point' END AS address_state""",
        """CASE WHEN has_area IS NULL THEN 'no_parcel' WHEN NOT has_area THEN 'no_area'
                ELSE 'has_centroid' END AS parcel_state""",
    )
