"""Sessionize each permit's edits into bursts separated by an inactivity gap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.operators.eligibility import with_lookup_key
from lotline.operators.partitioning import skew_join
from lotline.sources.scratch import materialize

MAX_GAP_MINUTES = 10


def edit_slots(edits: DataFrame, max_gap: int = MAX_GAP_MINUTES) -> DataFrame:
    """Deduplicate edits and aggregate them per permit into tumbling windows (slots) of `max_gap` minutes.

    `edits` may be a stream. Edits in one slot always belong to the same burst, so this bounds the number
    of rows per permit per day without affecting sessionization.
    """
    return (
        with_lookup_key(edits.dropDuplicates(["edit_id"]))
        .groupBy(
            "base_id",
            F.window("edited_at", f"{max_gap} minutes")["start"].alias("slot"),
        )
        .agg(
            F.expr("min(edited_at) AS first_at"),
            F.expr("count(*) AS n_edits"),
            F.expr("max(struct(edited_at, edit_id, lookup_key)) AS last_edit"),
        )
    )


def edit_bursts(slots: DataFrame, max_gap: int = MAX_GAP_MINUTES) -> DataFrame:
    """Merge the output of `edit_slots` into bursts, splitting only on gaps of more than `max_gap` minutes.

    Each permit's slots are sorted separately per day. Only bursts near midnight are then merged across days.
    """
    gap = f"INTERVAL {max_gap:d} MINUTES"
    within_day = f"to_date(first_at - {gap}) = to_date(last_edit.edited_at + {gap})"
    daily_bursts = _merge_adjacent_intervals(slots, "to_date(first_at)", gap)
    return _merge_adjacent_intervals(
        daily_bursts, f"IF({within_day}, to_date(first_at), NULL)", gap
    ).selectExpr(
        "base_id",
        "first_at",
        "last_edit.edited_at AS last_at",
        "n_edits",
        "last_edit.edit_id AS last_edit_id",
        "last_edit.lookup_key",
    )


def rebuild_bursts(
    bursts: DataFrame,
    slots: DataFrame,
    changed_slots: DataFrame,
    max_gap: int = MAX_GAP_MINUTES,
) -> DataFrame:
    """Recompute the bursts that `changed_slots` can affect. Bursts that no longer exist have a NULL `last_at`.

    Per permit, only the slots from the first to the last affected burst are sorted, not its whole history.
    """
    gap = f"INTERVAL {max_gap:d} MINUTES"
    changed_ranges = changed_slots.groupBy("base_id").agg(
        F.expr(f"min(first_at) - {gap} AS since"),
        F.expr(f"max(last_edit.edited_at) + {gap} AS until"),
    )
    affected = materialize(
        skew_join(bursts, changed_ranges, "base_id").filter(
            "last_at >= since AND first_at <= until"
        )
    )
    slot_bounds = changed_slots.selectExpr(
        "base_id", "first_at", "last_edit.edited_at AS last_at"
    )
    rebuild_ranges = slot_bounds.union(affected.select(*slot_bounds.columns)).groupBy(
        "base_id"
    )
    rebuild_ranges = rebuild_ranges.agg(
        F.expr("min(first_at) AS since"), F.expr("max(last_at) AS until")
    )
    in_range = skew_join(slots, rebuild_ranges, "base_id").filter(
        "first_at BETWEEN since AND until"
    )
    return edit_bursts(in_range, max_gap).join(
        affected.select("base_id", "first_at"), ["base_id", "first_at"], "full"
    )


def _merge_adjacent_intervals(
    intervals: DataFrame, partition_expr: str, gap: str
) -> DataFrame:
    """Merge intervals that are at most `gap` apart, per permit and value of `partition_expr`."""
    window_spec = "OVER (PARTITION BY base_id, stretch ORDER BY first_at)"
    return (
        intervals.withColumn("stretch", F.expr(partition_expr))
        .withColumn(
            "after_pause",
            F.expr(f"first_at > lag(last_edit.edited_at) {window_spec} + {gap}"),
        )
        .withColumn("burst_no", F.expr(f"count_if(after_pause) {window_spec}"))
        .groupBy("base_id", "stretch", "burst_no")
        .agg(
            *map(
                F.expr,
                (
                    "min(first_at) AS first_at",
                    "sum(n_edits) AS n_edits",
                    "max(last_edit) AS last_edit",
                ),
            )
        )
    )
