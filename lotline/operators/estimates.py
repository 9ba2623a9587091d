"""One-pass estimates from mergeable sketches, whose size does not grow with the data."""

from collections.abc import Mapping
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.keys import permit_key
from lotline.functions.text import null_to_empty, blank_to_null
from lotline.operators.partitioning import union_all
from lotline.operators.run_reports import with_overall_row

# 2^14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# Quantiles have a relative rank error of at most 1/2000.
QUANTILE_ACCURACY = 2000
# Tracking this many values keeps the error in a frequent value's count within 0.03% of the table's row count.
FREQUENT_VALUES_TRACKED = 10_000


def estimate_distinct_lookups(permits: DataFrame) -> DataFrame:
    """Estimate the number of distinct addresses and parcels in `permits`, per city and overall."""
    lookup_cols = {"addresses": permit_key(), "parcels": blank_to_null("parcel_no")}
    city_sketches = permits.groupBy(null_to_empty("city").alias("city")).agg(
        F.count("*").alias("n_permits"),
        *(
            F.hll_sketch_agg(column, DISTINCT_SKETCH_BITS).alias(name)
            for name, column in lookup_cols.items()
        ),
    )
    sketches = with_overall_row(
        city_sketches,
        F.expr("coalesce(sum(n_permits), 0) AS n_permits"),
        *(F.hll_union_agg(name).alias(name) for name in lookup_cols),
    )
    return sketches.selectExpr(
        "grain",
        "city",
        "n_permits",
        *(f"hll_sketch_estimate({name}) AS approx_{name}" for name in lookup_cols),
    )


def estimate_offset_quantiles(offsets: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of `distance` per `city`."""
    return (
        offsets.groupBy(null_to_empty("city").alias("city"))
        .agg(
            F.count("*").alias("n_permits"),
            F.percentile_approx("distance", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .selectExpr(
            "city",
            "n_permits",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
        )
    )


def find_hot_keys(
    keys_by_table: Mapping[str, DataFrame], min_fraction: float = 0.0075
) -> DataFrame:
    """Return `key_name, key_value, approx_rows, table_rows` for values in at least `min_fraction` of a table's rows.

    Each DataFrame must contain only the table's key columns and is scanned once for all of them.
    """
    top_k = ceil(1 / min_fraction)

    def estimate_frequent_values(table_name: str, keys_df: DataFrame) -> DataFrame:
        sketch_exprs = ", ".join(
            f"'{table_name}.{key}', approx_top_k(string({key}), {top_k}, {FREQUENT_VALUES_TRACKED})"
            for key in keys_df.columns
        )
        return keys_df.selectExpr(
            f"map({sketch_exprs}) AS frequent", "count(*) AS table_rows"
        )

    return (
        union_all(
            estimate_frequent_values(table_name, keys_df)
            for table_name, keys_df in keys_by_table.items()
        )
        .selectExpr("explode(frequent) AS (key_name, candidates)", "table_rows")
        .selectExpr(
            "key_name", "inline(candidates) AS (key_value, approx_rows)", "table_rows"
        )
        .filter(f"key_value IS NOT NULL AND approx_rows >= {min_fraction} * table_rows")
    )
