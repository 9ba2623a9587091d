"""Track how edits change the backlog from one alert slot to the next."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.times import timestamp_ntz_literal
from lotline.rules import DEFAULT_POLICY, AlertPolicy


def slots_between(
    spark: SparkSession,
    start: datetime,
    end: datetime,
    policy: AlertPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return each alert `slot` from `start` (inclusive) to `end` (exclusive)."""
    days = F.explode(F.sequence(F.lit(start.date()), F.lit(end.date()))).alias("day")
    slots = F.explode(
        F.array(
            *(_day_start_plus_hours("day", hour) for hour in sorted(set(policy.hours)))
        )
    ).alias("slot")
    in_range = (F.col("slot") >= timestamp_ntz_literal(start)) & (
        F.col("slot") < timestamp_ntz_literal(end)
    )
    return spark.range(1, numPartitions=1).select(days).select(slots).filter(in_range)


def compute_slot_states(
    edits: DataFrame, prior_states: DataFrame, policy: AlertPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the latest edit (`winner`) and backlog delta (`step`) for each `base_id` and `slot` with new edits.

    `winner` is a struct of `edited_at`, `edit_id` and whether that edit leaves the permit `unresolved`. `edits` has
    those columns and `received_at`, and `prior_states` has each of those permits' previous `winner`. Only the latest
    edit per permit and slot is shuffled, so even a heavily edited permit has just a few rows per day.
    """
    hours = [*sorted(policy.hours), 24 + min(policy.hours)]
    upcoming = (
        F.when(F.col("received_at") <= slot, slot)
        for slot in (_day_start_plus_hours("received_at", h) for h in hours)
    )
    latest_edits = edits.groupBy("base_id", F.coalesce(*upcoming).alias("slot"))
    latest_edits = latest_edits.agg(
        F.expr("max(struct(edited_at, edit_id, unresolved)) AS winner")
    )
    window_spec = "OVER (PARTITION BY base_id ORDER BY slot NULLS FIRST)"
    return (
        latest_edits.unionByName(
            prior_states.select("base_id", "winner"), allowMissingColumns=True
        )
        .withColumn("winner", F.expr(f"max(winner) {window_spec}"))
        .withColumn(
            "step",
            F.expr(
                f"int(winner.unresolved) - lag(int(winner.unresolved)) {window_spec}"
            ),
        )
        .filter("slot IS NOT NULL")
    )


def backlog_at(slots: DataFrame, deltas: DataFrame, initial_backlog: int) -> DataFrame:
    """Return each slot with its `backlog`: `initial_backlog` plus the running sum of `step`.

    The unpartitioned window runs in a single task, but on only one row per slot.
    """
    timeline = deltas.selectExpr("slot", "step", "false AS is_wanted").union(
        slots.selectExpr("slot", "0", "true")
    )
    totals = timeline.groupBy("slot").agg(
        F.expr("sum(step) AS step"), F.expr("any(is_wanted) AS is_wanted")
    )
    running_totals = totals.withColumn(
        "backlog", initial_backlog + F.expr("sum(step) OVER (ORDER BY slot)")
    )
    return running_totals.filter("is_wanted").select("slot", "backlog")


def _day_start_plus_hours(column: str, hours: int) -> Column:
    return F.expr(
        f"CAST(CAST({column} AS DATE) AS TIMESTAMP_NTZ) + make_dt_interval(0, {hours:d})"
    )
