"""Point-in-time eligibility by month.

Instead of evaluating the tables once per month, each row is encoded as a bitmask of the months in which it is
open, dated or recent. The master/associated pair rule of `project_status` is then applied with bitwise operations.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.operators.eligibility import is_recent, passed_final_inspections
from lotline.operators.partitioning import skew_join
from lotline.rules import DEFAULT_RULES, EligibilityRules
from lotline.sources.tables import PermitTables

# A bitmask is an array of 64-bit words, each of which holds this many months.
MONTHS_PER_WORD = 62


def open_permits_by_month(
    tables: PermitTables,
    first_month: date,
    last_month: date,
    rules: EligibilityRules = DEFAULT_RULES,
) -> DataFrame:
    """Return `as_of, n_open, n_entered, n_left` for the start of each month, using only data known at that time.

    Entries and exits are relative to the previous month. Inspections without a timestamp always count.
    """
    n_months = (
        12 * (last_month.year - first_month.year)
        + last_month.month
        - first_month.month
        + 1
    )
    word_indices = range(n_months // MONTHS_PER_WORD + 1)
    masks = _open_months(_permit_lifetimes(tables, first_month, rules), word_indices)
    mask_counts = (
        masks.join(tables.base_permit, "base_id", "left_semi")
        .groupBy("open_months")
        .count()
    )
    zero_mask_row = masks.sparkSession.range(1).selectExpr(
        f"array_repeat(0L, {len(word_indices)}) AS open_months", "0L AS count"
    )

    def is_open(month: str) -> str:
        return f"getbit(open_months[int(({month}) DIV {MONTHS_PER_WORD})], ({month}) % {MONTHS_PER_WORD}) = 1"

    return (
        mask_counts.union(zero_mask_row)
        .selectExpr("*", f"explode(sequence(1, {n_months})) AS month_no")
        .selectExpr(
            "*",
            f"{is_open('month_no')} AS is_open",
            f"{is_open('month_no - 1')} AS was_open",
        )
        .groupBy(
            F.expr(f"add_months(DATE '{first_month:%Y-%m}-01', month_no - 1) AS as_of")
        )
        .agg(
            F.expr("sum(IF(is_open, count, 0)) AS n_open"),
            F.expr("sum(IF(is_open AND NOT was_open, count, 0)) AS n_entered"),
            F.expr("sum(IF(was_open AND NOT is_open, count, 0)) AS n_left"),
        )
    )


def _permit_lifetimes(
    tables: PermitTables, first_month: date, rules: EligibilityRules
) -> DataFrame:
    """Return master and associated rows with the first month in which they count as `issued` and `closed`.

    `first_month` is month 1, and NULL means never.
    """

    def to_effective_month(time_col: str) -> str:
        return f"12 * (year({time_col}) - {first_month.year}) + month({time_col}) - {first_month.month} + 2"

    final_inspections = (
        passed_final_inspections(tables.inspection, tables.inspection_type, rules)
        .groupBy("permit_no")
        .agg(
            F.expr(
                f"min(coalesce({to_effective_month('inspected_at')}, 0)) AS finished"
            )
        )
    )
    masters = tables.master_permit.selectExpr(
        "*", "true AS is_master", f"{to_effective_month('co_date')} AS finished"
    )
    assocs = skew_join(
        tables.assoc_permit, final_inspections, "permit_no", "left"
    ).selectExpr("*", "false AS is_master")
    return (
        masters.unionByName(assocs, allowMissingColumns=True)
        .withColumn("recent", is_recent("issue_date", rules))
        .selectExpr(
            "base_id",
            "is_master",
            "recent",
            f"{to_effective_month('issue_date')} AS issued",
            f"least(finished, {to_effective_month('void_date')}) AS closed",
        )
    )


def _open_months(lifetimes: DataFrame, word_indices: range) -> DataFrame:
    """Compute the `open_months` bitmask for each project."""

    def build_word_expr(word_index: int) -> str:
        def mask_before(month: str) -> str:
            n_bits = f"greatest(least({month} - {word_index * MONTHS_PER_WORD}, {MONTHS_PER_WORD}), 0)"
            return f"(shiftleft(1L, {n_bits}) - 1)"

        def bit_or_if(condition: str, mask: str, default: int) -> str:
            return f"coalesce(bit_or(IF({condition}, {mask}, NULL)), {default}L)"

        open_mask = mask_before("closed")
        undated_mask = f"{open_mask} & {mask_before('issued')}"
        recent_mask = f"IF(recent, {open_mask} & ~{mask_before('issued')}, 0L)"
        open_by_master = f"{bit_or_if('is_master', recent_mask, 0)} & {bit_or_if('NOT is_master', open_mask, -1)}"
        open_by_assoc = f"{bit_or_if('is_master', undated_mask, -1)} & {bit_or_if('NOT is_master', recent_mask, 0)}"
        return f"({open_by_master}) | ({open_by_assoc})"

    return lifetimes.groupBy("base_id").agg(
        F.array(*(F.expr(build_word_expr(i)) for i in word_indices)).alias(
            "open_months"
        )
    )
