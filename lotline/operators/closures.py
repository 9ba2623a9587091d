"""Determine which projects have closed, and when, from passed final inspections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.operators.eligibility import is_recent
from lotline.operators.partitioning import skew_join
from lotline.rules import DEFAULT_RULES, EligibilityRules


def get_required_permit_numbers(
    base: DataFrame,
    masters: DataFrame,
    assocs: DataFrame,
    rules: EligibilityRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the distinct `base_id, permit_no` of the associated permits that must pass for a project to close.

    NULL permit numbers are kept: they can never pass, so their projects never close.
    """
    is_open = F.expr("co_date IS NULL AND void_date IS NULL")
    master_flags = masters.groupBy("base_id").agg(
        F.bool_or(is_open & is_recent("issue_date", rules)).alias("recent_master"),
        F.bool_or(is_open & F.isnull("issue_date")).alias("undated_master"),
    )
    eligible_by_own_date = F.expr("undated_master IS NOT FALSE") & is_recent(
        "issue_date", rules
    )
    required_permits = skew_join(
        assocs.filter("void_date IS NULL"), master_flags, "base_id", "left"
    ).filter(F.expr("recent_master IS TRUE") | eligible_by_own_date)
    return (
        skew_join(required_permits, base, "base_id", "left_semi")
        .select("base_id", "permit_no")
        .distinct()
    )


def find_closed_projects(
    required_permits: DataFrame, passed_finals: DataFrame
) -> DataFrame:
    """Return `base_id, n_numbers, closed_at` for projects whose required permits all appear in `passed_finals`.

    `passed_finals` has one row per `permit_no`, with the time it first passed as `passed_at`.
    """
    return (
        skew_join(
            required_permits,
            passed_finals.selectExpr("*", "true AS passed"),
            "permit_no",
            "left",
        )
        .groupBy("base_id")
        .agg(
            F.expr("count(*) AS n_numbers"),
            F.expr("max(passed_at) AS closed_at"),
            F.expr("count(passed) AS n_passed"),
        )
        .filter("n_passed = n_numbers")
        .drop("n_passed")
    )
