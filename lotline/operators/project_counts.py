"""Track open projects with counts that are updated incrementally from permit and inspection changes.

A *signed* row is a source row with a `weight`: 1 for an insert, -1 for a delete. Its *deltas* are its contribution
to the counts. Sums are order-independent, so a delete may even arrive before the corresponding insert.

Counts are kept at three levels: passed finals per permit number, associated permits per project and permit
number, and permits per project by kind. Applying a change never requires rereading a source row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.operators.eligibility import is_recent, passed_final_inspections
from lotline.operators.partitioning import skew_join
from lotline.rules import DEFAULT_RULES, EligibilityRules

ASSOC_COUNTS = ("n_held", "n_in_force", "n_recent")
# Recent and undated permits are counted only while they are open.
PROJECT_COUNTS = (
    "n_masters",
    "n_recent_masters",
    "n_undated_masters",
    "n_assocs",
    "n_open_assocs",
    "n_recent_assocs",
)
# True if any master/associated permit pair of a project is open and recent. Valid in both Spark and database SQL.
IS_OPEN = (
    "(n_recent_masters > 0 AND (n_assocs = 0 OR n_open_assocs > 0)"
    " OR n_recent_assocs > 0 AND (n_masters = 0 OR n_undated_masters > 0))"
)


def to_signed_rows(changes: DataFrame) -> DataFrame:
    """Convert CDC records to signed rows. The `before` or `after` image is NULL where the row did not exist."""
    images_expr = "inline(array(struct(before AS row, -1L AS weight), struct(after AS row, 1L AS weight)))"
    return (
        changes.selectExpr(images_expr)
        .filter("row IS NOT NULL")
        .select("row.*", "weight")
    )


def compute_final_deltas(
    inspections: DataFrame,
    inspection_types: DataFrame,
    rules: EligibilityRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the `n_finals` delta per `permit_no` from signed inspections."""
    passed = passed_final_inspections(inspections, inspection_types, rules)
    return passed.groupBy("permit_no").agg(F.sum("weight").alias("n_finals"))


def compute_assoc_deltas(
    assocs: DataFrame, rules: EligibilityRules = DEFAULT_RULES
) -> DataFrame:
    """Sum signed associated permits into total, non-void and recent non-void deltas per `permit_no` and `base_id`."""
    not_void = F.isnull("void_date")
    return assocs.groupBy("permit_no", "base_id").agg(
        F.sum("weight").alias("n_held"),
        F.sum(_weight_if(not_void)).alias("n_in_force"),
        F.sum(_weight_if(not_void & is_recent("issue_date", rules))).alias("n_recent"),
    )


def apply_final_deltas(stored: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return each permit number's updated `n_finals` and its previous count, `n_before`.

    `opened` is 1 if the permit's last passed final was removed, -1 if its first was added, otherwise 0.
    """
    combined = stored.selectExpr("*", "n_finals AS n_before").unionByName(
        deltas.selectExpr("*", "0L AS n_before")
    )
    totals = combined.groupBy("permit_no").agg(
        *(F.sum(name).alias(name) for name in ("n_finals", "n_before"))
    )
    return totals.selectExpr("*", "int(n_before > 0) - int(n_finals > 0) AS opened")


def compute_project_deltas(
    masters: DataFrame,
    assoc_deltas: DataFrame,
    stored_assoc_counts: DataFrame,
    finals: DataFrame,
    rules: EligibilityRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the `PROJECT_COUNTS` deltas for each project affected by a batch of changes.

    `masters` holds signed rows and `assoc_deltas` comes from `compute_assoc_deltas`. `finals` is the output of
    `apply_final_deltas` for all permit numbers in the batch. `stored_assoc_counts` must cover at least those
    that opened or closed. Associated permit deltas are counted using the permit number's current status;
    stored counts contribute only when that status changes.
    """
    is_open = F.expr("co_date IS NULL AND void_date IS NULL")
    from_masters = _select_project_counts(
        masters,
        n_masters=F.col("weight"),
        n_recent_masters=_weight_if(is_open & is_recent("issue_date", rules)),
        n_undated_masters=_weight_if(is_open & F.isnull("issue_date")),
    )
    from_assocs = _select_project_counts(
        skew_join(assoc_deltas, finals, "permit_no", "left"),
        n_assocs=F.col("n_held"),
        n_open_assocs=F.expr("IF(n_finals > 0, 0L, n_in_force)"),
        n_recent_assocs=F.expr("IF(n_finals > 0, 0L, n_recent)"),
    )
    from_status_changes = _select_project_counts(
        skew_join(stored_assoc_counts, finals.filter("opened != 0"), "permit_no"),
        n_open_assocs=F.expr("opened * n_in_force"),
        n_recent_assocs=F.expr("opened * n_recent"),
    )
    grouped_deltas = (
        from_masters.union(from_assocs).union(from_status_changes).groupBy("base_id")
    )
    return grouped_deltas.agg(*(F.sum(name).alias(name) for name in PROJECT_COUNTS))


def apply_deltas(
    stored: DataFrame, deltas: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the updated counts for the keys in `deltas`, including keys whose counts are now all 0."""
    count_cols = [name for name in deltas.columns if name not in keys]
    combined = stored.selectExpr("*", "false AS is_gain").unionByName(
        deltas.selectExpr("*", "true AS is_gain")
    )
    totals = combined.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in count_cols),
        F.expr("any(is_gain) AS is_gain"),
    )
    return totals.filter("is_gain").drop("is_gain")


def all_zero(*count_cols: str) -> Column:
    """Return whether all given columns are 0, which marks no-op deltas or counts that need not be stored."""
    return F.expr(" AND ".join(f"{name} = 0" for name in count_cols))


def _weight_if(condition: Column) -> Column:
    return F.when(condition, F.col("weight")).otherwise(0)


def _select_project_counts(df: DataFrame, **counts: Column) -> DataFrame:
    return df.select(
        "base_id",
        *(
            counts.get(name, F.lit(0)).cast("long").alias(name)
            for name in PROJECT_COUNTS
        ),
    )
