"""Queries that identify open, stale and pending permits and explain their status."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.keys import permit_key
from lotline.operators import (
    eligibility,
    eligibility_reports,
    history,
    properties,
    timeline,
)
from lotline.sources.schemas import (
    BASE_PERMIT,
    INSPECTION,
    INSPECTION_TYPE,
    PARCEL_SHAPE,
    PERMIT_EDIT,
)
from lotline.sources.tables import PermitTables, read_table, read_tables


def permit_address_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the key used to look up and store each permit's address."""
    return read_table(spark, input_dir, BASE_PERMIT).select("base_id", permit_key())


def passed_finals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count passed final inspections for each permit number that has any."""
    return eligibility.passed_finals(
        *read_tables(spark, input_dir, INSPECTION, INSPECTION_TYPE)
    )


def open_permits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return recent projects that are still open, with their latest issue date."""
    return eligibility.open_permits(PermitTables.read(spark, input_dir)).select(
        "base_id", "issued_at"
    )


def get_stale_permits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return permits, open or not, that were never geocoded or have changed since they were last geocoded."""
    stale_permits = eligibility.stale_permits(read_table(spark, input_dir, BASE_PERMIT))
    return stale_permits.select("base_id", "lookup_key", *eligibility.STALENESS_FLAGS)


def pending_permits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return open, recent permits whose location is missing or stale."""
    return eligibility.pending_permits(PermitTables.read(spark, input_dir)).select(
        *eligibility.PENDING_COLUMNS
    )


def get_pending_batch(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the 1,000 pending permits with the lowest IDs."""
    return eligibility.limit_to_first_batch(pending_permits(spark, input_dir))


def get_requested_parcels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the parcels referenced by pending permits, with their permit and shape counts."""
    permit_counts = (
        pending_permits(spark, input_dir)
        .groupBy("parcel_no")
        .agg(F.count("*").alias("n_permits"))
    )
    shape_counts = (
        read_table(spark, input_dir, PARCEL_SHAPE)
        .groupBy("pin")
        .count()
        .toDF("parcel_no", "n_shapes")
    )
    return permit_counts.join(shape_counts, "parcel_no", "left").fillna(0, "n_shapes")


def get_permit_skip_reasons(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the reason the next run will process or skip each permit."""
    return eligibility_reports.skip_reasons(PermitTables.read(spark, input_dir))


def cutoff_year_sweep(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the backfill size for each cutoff year from 2010 to 2024."""
    return eligibility_reports.cutoff_year_sweep(
        PermitTables.read(spark, input_dir), 2010, 2024
    )


def open_permits_by_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count open projects, with inflow and outflow, at the start of each month from 2015 to January 2025."""
    return timeline.open_permits_by_month(
        PermitTables.read(spark, input_dir), date(2015, 1, 1), date(2025, 1, 1)
    )


def find_collation_differences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find permits that are pending only because of exact string comparison."""
    return eligibility_reports.collation_differences(
        PermitTables.read(spark, input_dir)
    )


def build_permit_address_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the version history of each permit's address key and parcel number."""
    return history.address_history(
        *read_tables(spark, input_dir, BASE_PERMIT, PERMIT_EDIT)
    )


def group_permits_by_property(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group permits that refer to the same property."""
    return properties.property_groups(read_table(spark, input_dir, BASE_PERMIT))
