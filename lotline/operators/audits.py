"""Data-quality audits of the source tables and of the shared error log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.points import distance, is_valid_point, round_to_six_decimals
from lotline.functions.text import is_blank, null_to_empty, trim_or_empty
from lotline.operators.addresses import address_points, get_keyed_sites
from lotline.operators.partitioning import skew_join, repartition_for_compute, union_all
from lotline.sources.schemas import SITE_ADDRESS
from lotline.sources.scratch import materialize_if_any
from lotline.sources.tables import PermitTables

# Sampling fraction for skew detection, and the estimated row count above which a key is considered hot.
SAMPLE_SHARE, FREQUENT_ROWS = 0.001, 20_000


def find_orphan_records(tables: PermitTables, shapes: DataFrame) -> DataFrame:
    """Return `problem, key_value, n_rows` for every key that violates referential integrity in the source tables.

    Both sides of a relationship are counted in one aggregation. Unlike a join, this avoids both sorting them and
    holding all the parent keys in every task.
    """

    def find_orphans(child: DataFrame, column: str, parent: DataFrame) -> DataFrame:
        keys = child.selectExpr(column, "false AS is_known").union(
            parent.selectExpr(column, "true")
        )
        return _counted(keys, column, "any(is_known) AS is_known").filter(
            "NOT is_known"
        )

    permit_numbers = _counted(
        tables.assoc_permit, "permit_no", "min(base_id) < max(base_id) AS is_shared"
    )
    with_parcel = tables.base_permit.filter(~is_blank("parcel_no"))
    violations = {
        "master_without_base": find_orphans(
            tables.master_permit, "base_id", tables.base_permit
        ),
        "assoc_without_base": find_orphans(
            tables.assoc_permit, "base_id", tables.base_permit
        ),
        "inspection_without_assoc": find_orphans(
            tables.inspection, "permit_no", tables.assoc_permit
        ),
        "inspection_without_type": find_orphans(
            tables.inspection, "code", tables.inspection_type
        ),
        "parcel_without_shape": find_orphans(
            with_parcel, "parcel_no", shapes.withColumnRenamed("pin", "parcel_no")
        ),
        "number_in_several_bases": permit_numbers.filter("is_shared"),
    }
    return union_all(
        df.selectExpr(
            f"'{problem}' AS problem",
            f"string({df.columns[0]}) AS key_value",
            "count AS n_rows",
        )
        for problem, df in violations.items()
    )


def find_key_collisions(sites: DataFrame) -> DataFrame:
    """Return the lookup keys shared by multiple distinct addresses, such as unit N and direction N."""
    addresses = (
        get_keyed_sites(sites)
        .withColumns(
            {name: trim_or_empty(name) for name in ("unit", "pre_dir", "suffix_dir")}
        )
        .groupBy("lookup_key", *SITE_ADDRESS)
        .agg(
            F.expr("count(*) AS n_sites"),
            F.expr("max(IF(x IS NULL, NULL, object_id)) AS winner_id"),
        )
    )
    return (
        addresses.groupBy("lookup_key")
        .agg(
            F.expr("count(*) AS n_addresses"),
            F.expr("sum(n_sites) AS n_sites"),
            F.expr("max(winner_id) AS winner_id"),
        )
        .filter("n_addresses > 1")
    )


def find_site_conflicts(sites: DataFrame, tolerance: float = 25) -> DataFrame:
    """Return the addresses that have another site more than `tolerance` away from their latest point."""
    latest = address_points(sites).filter(is_valid_point())
    latest = latest.selectExpr(
        "lookup_key", "object_id AS winner_id", "x AS winner_x", "y AS winner_y"
    )
    return (
        skew_join(get_keyed_sites(sites).filter(is_valid_point()), latest, "lookup_key")
        .filter("object_id != winner_id")
        .withColumn(
            "distance",
            round_to_six_decimals(distance("x", "y", "winner_x", "winner_y")),
        )
        .groupBy("lookup_key", "winner_id")
        .agg(
            F.expr("count(*) AS n_others"),
            F.expr(f"count_if(distance > {tolerance}) AS n_far"),
            F.expr("max(struct(distance, object_id)).object_id AS farthest_id"),
            F.expr("max(distance) AS max_distance"),
        )
        .filter("n_far > 0")
    )


def summarize_errors(error_log: DataFrame) -> DataFrame:
    """Count errors per day, application, component and message pattern, with numbers in messages masked."""
    return error_log.groupBy(
        F.to_date("logged_at").alias("log_day"),
        null_to_empty("application").alias("application"),
        null_to_empty("error_source").alias("error_source"),
        F.regexp_replace(null_to_empty("error_message"), "[0-9]+", "#").alias(
            "pattern"
        ),
    ).agg(
        F.count("*").alias("n_errors"),
        F.count_if(~is_blank("query_text")).alias("n_with_query"),
        F.min("logged_at").alias("first_at"),
        F.max("logged_at").alias("last_at"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column in a single scan: `n_rows`, `n_null` and, for strings, `n_spaces_only`, `n_chars`."""

    def build_profile_expr(name: str, dtype: str) -> str:
        is_string = dtype == "string"
        spaces_only = f"count_if(trim({name}) = '')" if is_string else "bigint(NULL)"
        chars = f"coalesce(sum(length({name})), 0)" if is_string else "bigint(NULL)"
        return f"""struct('{name}' AS column_name, count(*) AS n_rows, count_if({name} IS NULL) AS n_null,
                          {spaces_only} AS n_spaces_only, {chars} AS n_chars)"""

    profiles = ", ".join(build_profile_expr(name, dtype) for name, dtype in df.dtypes)
    return df.selectExpr(f"array({profiles}) AS profiles").selectExpr(
        "inline(profiles)"
    )


def _counted(df: DataFrame, column: str, agg_expr: str) -> DataFrame:
    """Compute the exact `count` and `agg_expr` for each non-NULL key, keeping the number of keys per task small.

    Short keys compress so well that adaptive execution would coalesce millions of them into one task, so rows go
    through `repartition_for_compute`. Hot keys are partially aggregated before the shuffle instead. Sampling only
    decides which path a key takes and does not affect the result.
    """
    df = df.dropna(subset=column)
    aggs = (F.expr("count(*) AS count"), F.expr(agg_expr))
    sample_counts = (
        df.select(column).sample(SAMPLE_SHARE, seed=0).groupBy(column).count()
    )
    hot_keys = materialize_if_any(
        sample_counts.filter(F.col("count") > SAMPLE_SHARE * FREQUENT_ROWS).select(
            column
        )
    )
    if hot_keys is None:
        return repartition_for_compute(df, column).groupBy(column).agg(*aggs)
    cold_counts = (
        repartition_for_compute(skew_join(df, hot_keys, column, "left_anti"), column)
        .groupBy(column)
        .agg(*aggs)
    )
    return cold_counts.union(
        skew_join(df, hot_keys, column, "left_semi").groupBy(column).agg(*aggs)
    )
