"""Queries that load, merge and audit the source tables."""

from pyspark.sql import DataFrame, SparkSession

from lotline.functions.keys import permit_key
from lotline.operators import audits, estimates
from lotline.plans import loads, merges
from lotline.sources.delimited import write_csv
from lotline.sources.schemas import (
    ASSOC_PERMIT,
    BASE_PERMIT,
    ERROR_LOG,
    INSPECTION,
    PARCEL_SHAPE,
)
from lotline.sources.scratch import new_scratch_path
from lotline.sources.tables import PermitTables, read_table, read_tables


def source_snapshot_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load a validated snapshot of the seven source tables and return its manifest."""
    return loads.load_snapshot(spark, input_dir, new_scratch_path(spark))


def round_trip_permits_via_csv(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the permit table to CSV and load it back."""
    csv_dir = new_scratch_path(spark)
    write_csv(read_table(spark, input_dir, BASE_PERMIT), csv_dir)
    return loads.load_csv(spark, csv_dir, new_scratch_path(spark), BASE_PERMIT)


def get_merged_permits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the permit table after merging the permit edit feed."""
    return merges.merge_permit_feed(spark, input_dir, new_scratch_path(spark))


def get_merged_sites(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the address layer after merging valid upserts and deletes from the site change feed."""
    return merges.merge_site_feed(spark, input_dir, new_scratch_path(spark))


def orphan_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find values that violate referential integrity between the source tables."""
    return audits.find_orphan_records(
        PermitTables.read(spark, input_dir), read_table(spark, input_dir, PARCEL_SHAPE)
    )


def summarize_error_log(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate the shared error log into daily counts per error type."""
    return audits.summarize_errors(read_table(spark, input_dir, ERROR_LOG))


def approx_distinct_lookups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of distinct addresses and parcels that a full geocoding run would look up."""
    return estimates.estimate_distinct_lookups(
        read_table(spark, input_dir, BASE_PERMIT)
    )


def find_skewed_join_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find hot keys that skew joins, such as blanket permits, campuses and catch-all parcels."""
    tables = (INSPECTION, ASSOC_PERMIT, PARCEL_SHAPE, BASE_PERMIT)
    inspections, assoc_permits, shapes, permits = read_tables(spark, input_dir, *tables)
    return estimates.find_hot_keys(
        {
            INSPECTION.name: inspections.select("permit_no"),
            ASSOC_PERMIT.name: assoc_permits.select("base_id"),
            PARCEL_SHAPE.name: shapes.select("pin"),
            BASE_PERMIT.name: permits.select("parcel_no", permit_key()),
        }
    )
