"""Select open building projects and the permits that need geocoding."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.functions.keys import permit_key
from lotline.functions.text import is_blank
from lotline.operators.partitioning import skew_join
from lotline.rules import DEFAULT_RULES, EligibilityRules
from lotline.sources.tables import PermitTables

PENDING_COLUMNS = ("base_id", "parcel_no", "lookup_key")

# Conditions that mark a stored location as stale. None of them evaluates to NULL.
STALENESS_FLAGS = {
    "never_geocoded": "geocoded_at IS NULL",
    "parcel_changed": "coalesce(parcel_no, '') != coalesce(geocoded_parcel, '')",
    "address_changed": "lookup_key != coalesce(geocoded_address, '')",
}


def passed_final_inspections(
    inspections: DataFrame,
    inspection_types: DataFrame,
    rules: EligibilityRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the passed final inspections, which close their permit. `inspections` may be a stream."""
    final_codes = inspection_types.filter(
        f"is_final = 1 AND kind != {rules.exempt_kind:d}"
    ).select("code")
    passed = inspections.filter(F.col("result").isin(*rules.passing_results)).filter(
        "permit_no IS NOT NULL"
    )
    return passed.join(final_codes, "code", "left_semi")


def passed_finals(
    inspections: DataFrame,
    inspection_types: DataFrame,
    rules: EligibilityRules = DEFAULT_RULES,
) -> DataFrame:
    """Return `permit_no, n_finals` for each permit with a passed final, counting only finals with a request id."""
    passed = passed_final_inspections(inspections, inspection_types, rules)
    return passed.groupBy("permit_no").agg(F.count("request_id").alias("n_finals"))


def project_status(
    tables: PermitTables, rules: EligibilityRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize each project's master and associated permits in one row.

    Status is defined over the cross product of a project's master and associated permits, where an empty
    side is treated as one open, undated permit. A pair uses the master's issue date, falling back to the
    associated permit's, and is open if both are. The pairs are never materialized: a large project has
    millions, and their latest date can be derived from a few aggregates of each side.

    Returns `base_id`, `n_masters`, `n_assocs`, `last_issued_at` (the latest date of any pair) and
    `issued_at` (the latest date of an open pair).
    """
    finished = passed_finals(tables.inspection, tables.inspection_type, rules)
    finished = finished.selectExpr("permit_no", "true AS finished")
    masters = tables.master_permit.selectExpr(
        "base_id",
        "true AS is_master",
        "issue_date",
        "co_date IS NULL AND void_date IS NULL AS is_open",
    )
    assocs = skew_join(tables.assoc_permit, finished, "permit_no", "left").selectExpr(
        "base_id",
        "false AS is_master",
        "issue_date",
        "void_date IS NULL AND finished IS NULL AS is_open",
    )
    return (
        masters.union(assocs)
        .groupBy("base_id")
        .agg(
            F.expr("count_if(is_master) AS n_masters"),
            F.expr("count_if(NOT is_master) AS n_assocs"),
            _latest_pair_date(among="true").alias("last_issued_at"),
            _latest_pair_date(among="is_open").alias("issued_at"),
        )
    )


def _latest_pair_date(among: str) -> Column:
    master_filter = f"is_master AND {among}"
    assoc_filter = f"NOT is_master AND {among}"
    has_assoc = f"every(is_master) OR any({assoc_filter})"
    has_undated_master = (
        f"NOT any(is_master) OR any({master_filter} AND issue_date IS NULL)"
    )
    return F.expr(
        f"""greatest(IF({has_assoc}, max(IF({master_filter}, issue_date, NULL)), NULL),
                     IF({has_undated_master}, max(IF({assoc_filter}, issue_date, NULL)), NULL))"""
    )


def is_recent(date_col: str, rules: EligibilityRules = DEFAULT_RULES) -> Column:
    """Return whether a date is after the cutoff year; false for NULL."""
    return F.expr(f"(year({date_col}) > {rules.cutoff_year:d}) IS TRUE")


def open_permits(
    tables: PermitTables, rules: EligibilityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the `base_permit` rows of recent projects that are still open, with `issued_at`."""
    recent = project_status(tables, rules).filter(is_recent("issued_at", rules))
    return tables.base_permit.join(recent.select("base_id", "issued_at"), "base_id")


def with_open_flag(
    tables: PermitTables, rules: EligibilityRules = DEFAULT_RULES
) -> DataFrame:
    """Return all `base_permit` rows, with an `is_open` flag marking those in `open_permits`."""
    joined = tables.base_permit.join(
        project_status(tables, rules).select("base_id", "issued_at"), "base_id", "left"
    )
    return joined.withColumn("is_open", is_recent("issued_at", rules)).drop("issued_at")


def with_lookup_key(permits: DataFrame) -> DataFrame:
    """Add `lookup_key` to permits or permit edits."""
    return permits.withColumn("lookup_key", permit_key())


def is_stale() -> Column:
    """Return whether a permit was never geocoded or has changed since. Requires `lookup_key`."""
    return F.expr(" OR ".join(STALENESS_FLAGS.values()))


def stale_permits(permits: DataFrame) -> DataFrame:
    """Return permits that have a parcel number and a stale location, with `lookup_key` and the staleness flags."""
    flags = {name: F.expr(condition) for name, condition in STALENESS_FLAGS.items()}
    return (
        with_lookup_key(permits)
        .filter(~is_blank("parcel_no") & is_stale())
        .withColumns(flags)
    )


def pending_permits(
    tables: PermitTables, rules: EligibilityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the open, recent and stale `base_permit` rows that a run processes, with `lookup_key`."""
    return stale_permits(open_permits(tables, rules))


def limit_to_first_batch(pending: DataFrame, batch_size: int = 1000) -> DataFrame:
    """Return the `batch_size` permits with the lowest ids, for a trial run or a throttled database."""
    return pending.orderBy("base_id").limit(batch_size)
