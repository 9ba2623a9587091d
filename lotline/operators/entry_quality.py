"""Daily data quality metrics for clerks' permit edits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.operators.eligibility import with_lookup_key
from lotline.operators.partitioning import skew_join

_COUNT_CONDITIONS = {
    "n_edits": "true",
    "n_address_known": "address_known",
    "n_parcel_known": "parcel_known",
    "n_neither": "address_known IS NULL AND parcel_known IS NULL",
    "n_late": "received_at > edited_at + INTERVAL 1 HOUR",
}


def edit_tallies(
    edits: DataFrame, addresses: DataFrame, parcels: DataFrame
) -> DataFrame:
    """Return `edit_day`, `edit_id` and a 0/1 flag per metric for each edit.

    `addresses` and `parcels` must hold the distinct `lookup_key` and `parcel_no` values in the map data.
    """
    edits = with_lookup_key(edits)
    addresses = addresses.selectExpr("lookup_key", "true AS address_known")
    parcels = parcels.selectExpr("parcel_no", "true AS parcel_known")
    joined = skew_join(
        skew_join(edits, addresses, "lookup_key", "left"), parcels, "parcel_no", "left"
    )
    flag_exprs = (
        f"IF({condition}, 1L, 0L) AS {name}"
        for name, condition in _COUNT_CONDITIONS.items()
    )
    return joined.selectExpr("to_date(edited_at) AS edit_day", "edit_id", *flag_exprs)


def aggregate_daily_totals(edit_flags: DataFrame) -> DataFrame:
    """Sum the output of `edit_tallies` per day."""
    return edit_flags.groupBy("edit_day").agg(
        *(F.sum(name).alias(name) for name in _COUNT_CONDITIONS)
    )
