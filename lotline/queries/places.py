"""Spatial queries on addresses, parcels and geocoded permits."""

from pyspark.sql import DataFrame, SparkSession

from lotline.functions.points import is_valid_point
from lotline.functions.projection import LambertConic, TransverseMercator
from lotline.functions.text import is_blank
from lotline.geometry import neighbourhoods, overlay
from lotline.geometry.ground import load_footprints
from lotline.operators.addresses import address_points
from lotline.operators.eligibility import (
    PENDING_COLUMNS,
    open_permits,
    with_lookup_key,
    with_open_flag,
)
from lotline.operators.estimates import estimate_offset_quantiles
from lotline.operators.partitioning import skew_join
from lotline.plans.lookups import Lookups
from lotline.sources.schemas import BASE_PERMIT, MAP_PROJECTION
from lotline.sources.scratch import materialize
from lotline.sources.tables import MapLayers, PermitTables, SourceError, read_table


def join_sites_to_parcels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Spatially join each address point to the parcels that contain it."""
    layers = MapLayers.read(spark, input_dir)
    return overlay.sites_in_parcels(
        layers.address_site, load_footprints(layers.parcel_shape)
    )


def address_parcel_agreement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check whether each permit's address point falls within the parcel that the permit references."""
    permits = with_lookup_key(read_table(spark, input_dir, BASE_PERMIT))
    lookups = Lookups.of_map(MapLayers.read(spark, input_dir))
    offsets = overlay.address_offsets(permits, lookups.addresses, lookups.centroids)
    return overlay.with_on_parcel_flag(offsets, lookups.ground)


def infer_parcel_from_address(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer the parcel from the address point for permits with a blank or unknown parcel number.

    Geocoding skips permits without a parcel number even when their address is on the map.
    """
    layers = MapLayers.read(spark, input_dir)
    known_parcels = (
        layers.parcel_shape.filter(~is_blank("pin"))
        .selectExpr("pin AS parcel_no")
        .distinct()
    )
    permits = with_lookup_key(read_table(spark, input_dir, BASE_PERMIT)).select(
        *PENDING_COLUMNS
    )
    unmatched_permits = materialize(
        skew_join(permits, known_parcels, "parcel_no", "left_anti")
    )
    inferred_parcels = overlay.parcels_at_addresses(
        unmatched_permits,
        address_points(layers.address_site),
        load_footprints(layers.parcel_shape),
    )
    return inferred_parcels.select("base_id", "parcel_no", "n_parcels", "pin")


def approx_offset_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate quantiles of the distance between address points and parcel centroids, per city."""
    permits = with_lookup_key(read_table(spark, input_dir, BASE_PERMIT))
    lookups = Lookups.of_map(MapLayers.read(spark, input_dir))
    return estimate_offset_quantiles(
        overlay.address_offsets(permits, lookups.addresses, lookups.centroids)
    )


def find_nearest_address_to_parcel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the nearest address point within 500 map units of each parcel's centroid."""
    lookups = Lookups.of_map(MapLayers.read(spark, input_dir))
    return neighbourhoods.nearest_addresses(lookups.centroids, lookups.addresses)


def compute_permit_longitude_latitude(
    spark: SparkSession,
    input_dir: str,
    projection: LambertConic | TransverseMercator | None = None,
) -> DataFrame:
    """Return geocoded permits with longitude and latitude. The projection defaults to the one in `map_projection`."""
    if projection is None:
        crs_rows = (
            read_table(spark, input_dir, MAP_PROJECTION)
            .drop("system_id")
            .distinct()
            .take(2)
        )
        if len(crs_rows) != 1:
            raise SourceError(
                MAP_PROJECTION.name, "there must be exactly one coordinate system"
            )
        projection = LambertConic(**crs_rows[0].asDict())
    geocoded_permits = (
        read_table(spark, input_dir, BASE_PERMIT)
        .filter(is_valid_point())
        .select("base_id", "x", "y")
    )
    return projection.with_degrees(geocoded_permits)


def build_permit_density_grid(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count geocoded permits per grid cell at three zoom levels."""
    return neighbourhoods.density_grid(
        with_open_flag(PermitTables.read(spark, input_dir))
    )


def nearby_open_permits(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each open, geocoded permit, count the others within 300 map units and find the nearest."""
    geocoded_permits = neighbourhoods.located_points(
        open_permits(PermitTables.read(spark, input_dir))
    )
    return neighbourhoods.nearby_permits(geocoded_permits)


def find_permit_hotspots(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find dense clusters of open, geocoded permits."""
    geocoded_permits = neighbourhoods.located_points(
        open_permits(PermitTables.read(spark, input_dir))
    )
    return neighbourhoods.hotspots(geocoded_permits)
