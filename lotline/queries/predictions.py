"""Queries that train and apply each model on the tables in an input directory."""

from pyspark.sql import DataFrame, SparkSession

from lotline.geometry.neighbourhoods import located_points
from lotline.models.address_matches import propose_sites
from lotline.models.address_misses import predict_misses
from lotline.models.street_lines import fit_street_sides
from lotline.models.zip_areas import predict_zips
from lotline.models.zones import assign_work_zones
from lotline.operators.eligibility import open_permits
from lotline.operators.interpolation import street_anchors
from lotline.sources.schemas import ADDRESS_SITE, BASE_PERMIT, PERMIT_EDIT
from lotline.sources.tables import PermitTables, read_table, read_tables


def address_match_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Propose a site for each permit with an unmatched address, using a model trained on past corrections."""
    return propose_sites(
        *read_tables(spark, input_dir, BASE_PERMIT, ADDRESS_SITE, PERMIT_EDIT)
    )


def address_miss_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict the probability that each permit's address lookup fails, without using map data as features."""
    return predict_misses(*read_tables(spark, input_dir, BASE_PERMIT, ADDRESS_SITE))


def zip_from_location_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each site's ZIP code from its coordinates."""
    return predict_zips(read_table(spark, input_dir, ADDRESS_SITE))


def predict_street_positions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each address's position along its side of the street and flag outliers."""
    return fit_street_sides(street_anchors(read_table(spark, input_dir, ADDRESS_SITE)))


def inspection_zones(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster open, geocoded permits into twelve compact work zones."""
    return assign_work_zones(
        located_points(open_permits(PermitTables.read(spark, input_dir)))
    )
