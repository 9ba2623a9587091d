"""Reports that explain the selection of pending permits and show how other rules would change it."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.text import is_blank, collation_key
from lotline.operators.eligibility import (
    is_recent,
    is_stale,
    open_permits,
    pending_permits,
    project_status,
    with_lookup_key,
)
from lotline.rules import DEFAULT_RULES, EligibilityRules
from lotline.sources.tables import PermitTables


def skip_reasons(
    tables: PermitTables, rules: EligibilityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the first eligibility check that each permit fails, or `pending` if it passes them all."""
    reason = (
        F.when(F.isnull("n_masters"), "no_permits")
        .when(F.isnull("last_issued_at"), "not_issued")
        .when(~is_recent("last_issued_at", rules), "too_old")
        .when(~is_recent("issued_at", rules), "closed")
        .when(is_blank("parcel_no"), "no_parcel")
        .when(~is_stale(), "current")
        .otherwise("pending")
    )
    return (
        with_lookup_key(tables.base_permit)
        .join(project_status(tables, rules), "base_id", "left")
        .select("base_id", reason.alias("reason"), "n_masters", "n_assocs")
        .fillna(0, ["n_masters", "n_assocs"])
    )


def cutoff_year_sweep(
    tables: PermitTables,
    first_year: int,
    last_year: int,
    rules: EligibilityRules = DEFAULT_RULES,
) -> DataFrame:
    """Count open permits, pending permits, and distinct addresses and parcels to look up for each cutoff year.

    Anything that qualifies under one cutoff also qualifies under all earlier ones. A single pass finds the
    last qualifying cutoff of each permit, address and parcel, and only their histogram is exploded to all years.
    """
    permits = with_lookup_key(
        open_permits(tables, replace(rules, cutoff_year=first_year))
    ).withColumns(
        {
            "last_cutoff": F.expr(f"least(year(issued_at) - 1, {last_year:d})"),
            "pending": ~is_blank("parcel_no") & is_stale(),
        }
    )
    unpivoted = permits.selectExpr(
        "last_cutoff",
        """stack(4, 'n_open', string(last_cutoff), false, true,
                    'n_pending', string(last_cutoff), false, pending,
                    'n_addresses', lookup_key, true, pending,
                    'n_parcels', parcel_no, true, pending) AS (measure, item, counts_once, applies)""",
    )
    measures = ("n_open", "n_pending", "n_addresses", "n_parcels")
    histogram = (
        unpivoted.filter("applies")
        .groupBy("measure", "item", "counts_once")
        .agg(
            F.expr("max(last_cutoff) AS last_cutoff"),
            F.expr("IF(counts_once, 1, count(*)) AS n"),
        )
        .groupBy("last_cutoff")
        .agg(
            *(
                F.expr(f"sum(IF(measure = '{name}', n, 0)) AS {name}")
                for name in measures
            )
        )
    )
    last_year_placeholder = tables.base_permit.sparkSession.range(1).selectExpr(
        f"{last_year:d} AS last_cutoff"
    )
    return (
        histogram.unionByName(last_year_placeholder, allowMissingColumns=True)
        .selectExpr(
            f"explode(sequence({first_year:d}, last_cutoff)) AS cutoff_year", *measures
        )
        .groupBy("cutoff_year")
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in measures))
    )


def collation_differences(
    tables: PermitTables, rules: EligibilityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the pending permits that a collation ignoring case and trailing spaces would exclude."""
    normalized_tables = replace(
        tables,
        assoc_permit=_normalize_for_collation(tables.assoc_permit, "permit_no"),
        inspection=_normalize_for_collation(
            tables.inspection, "permit_no", "code", "result"
        ),
        inspection_type=_normalize_for_collation(tables.inspection_type, "code"),
    )
    closed_flags = project_status(normalized_tables, rules).select(
        "base_id", (~is_recent("issued_at", rules)).alias("loosely_closed")
    )
    compared_cols = ("parcel_no", "geocoded_parcel", "lookup_key", "geocoded_address")
    return (
        _normalize_for_collation(pending_permits(tables, rules), *compared_cols)
        .join(closed_flags, "base_id")
        .select("base_id", "loosely_closed", (~is_stale()).alias("loosely_current"))
        .filter("loosely_closed OR loosely_current")
    )


def _normalize_for_collation(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: collation_key(name) for name in columns})
