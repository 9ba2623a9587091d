"""The address lookup table: one map point per address key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.keys import site_key
from lotline.operators.eligibility import with_lookup_key
from lotline.operators.partitioning import rows_matching, skew_join


def get_keyed_sites(sites: DataFrame) -> DataFrame:
    """Drop sites with a NULL in any required address field and add `lookup_key`."""
    return sites.dropna(subset=["house", "street", "community", "zip"]).withColumn(
        "lookup_key", site_key()
    )


def filter_requested_sites(sites: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the sites whose `lookup_key` appears in `requests`."""
    return rows_matching(get_keyed_sites(sites), requests, "lookup_key")


def address_points(sites: DataFrame, *extra_columns: str) -> DataFrame:
    """Return `lookup_key, object_id, x, y` of the latest site with a non-NULL x for each address.

    The latest site is used even if its coordinates are implausible; validation is left to the caller.
    """
    return get_latest_points(get_keyed_sites(sites), *extra_columns)


def get_latest_points(sites: DataFrame, *extra_columns: str) -> DataFrame:
    """Return `address_points` for sites that already have a `lookup_key`."""
    latest_aggs = [
        F.max_by(name, "object_id").alias(name) for name in ("x", "y", *extra_columns)
    ]
    return (
        sites.filter("x IS NOT NULL")
        .groupBy("lookup_key")
        .agg(F.max("object_id").alias("object_id"), *latest_aggs)
    )


def with_site_id(permits: DataFrame, sites: DataFrame) -> DataFrame:
    """Add `lookup_key` and the matching site's `object_id`, which is NULL if there is no match."""
    site_lookup = address_points(sites).select("lookup_key", "object_id")
    return skew_join(with_lookup_key(permits), site_lookup, "lookup_key", "left")


def unmatched_permits(permits: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the permits whose address is not in the lookup table, with their `lookup_key`."""
    site_keys = address_points(sites).select("lookup_key")
    return skew_join(with_lookup_key(permits), site_keys, "lookup_key", "left_anti")
