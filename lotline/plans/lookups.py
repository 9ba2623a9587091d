"""Address and parcel lookup tables, and the permit geocoding that uses them."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame

from lotline.geometry.centroids import parcel_centroids
from lotline.geometry.ground import build_parcel_footprints
from lotline.geometry.shapes import load_polygons, filter_referenced_shapes
from lotline.operators.addresses import address_points, get_keyed_sites
from lotline.operators.bloom import possibly_matching
from lotline.operators.eligibility import PENDING_COLUMNS, pending_permits
from lotline.operators.locations import build_change_set, resolve_locations
from lotline.operators.partitioning import can_broadcast, rows_matching
from lotline.operators.rejects import permit_rejects, shape_rejects
from lotline.rules import DEFAULT_RULES, EligibilityRules
from lotline.sources.scratch import materialize
from lotline.sources.tables import MapLayers, PermitTables


@dataclass(frozen=True)
class Lookups:
    """A map's address points and parcel centroids, plus the geometry used to compute the centroids."""

    addresses: DataFrame
    centroids: DataFrame
    polygons: DataFrame
    ground: DataFrame

    @classmethod
    def of_map(cls, layers: MapLayers) -> Self:
        """Build lookups for the whole map."""
        polygons = load_polygons(layers.parcel_shape)
        footprints = build_parcel_footprints(polygons)
        return cls(
            address_points(layers.address_site),
            parcel_centroids(footprints),
            polygons,
            footprints,
        )

    @classmethod
    def for_permits(cls, layers: MapLayers, permits: DataFrame) -> Self:
        """Build lookups for the parcels and addresses referenced by the materialized `permits`.

        Filtering the sites only helps if it avoids a shuffle, which costs more than grouping them by address.
        Keys too numerous to broadcast are therefore applied as a Bloom filter, which may keep extra addresses.
        """
        filter_by_key = rows_matching if can_broadcast(permits) else possibly_matching
        sites = filter_by_key(
            get_keyed_sites(layers.address_site), permits, "lookup_key"
        )
        return cls.of_map(
            MapLayers(sites, filter_referenced_shapes(layers.parcel_shape, permits))
        )


@dataclass(frozen=True)
class Geocoding:
    """Resolved permits that have not been written back yet, and the polygon table they were resolved with."""

    resolved: DataFrame
    polygons: DataFrame

    @classmethod
    def of_pending(
        cls,
        tables: PermitTables,
        layers: MapLayers,
        rules: EligibilityRules = DEFAULT_RULES,
    ) -> Self:
        """Geocode all pending permits, keeping the `city` column for reporting."""
        return cls.of_permits(
            materialize(
                pending_permits(tables, rules).select(*PENDING_COLUMNS, "city")
            ),
            layers,
        )

    @classmethod
    def of_permits(cls, permits: DataFrame, layers: MapLayers) -> Self:
        """Geocode materialized permits that have a `lookup_key`."""
        lookups = Lookups.for_permits(layers, permits)
        return cls(
            resolve_locations(permits, lookups.addresses, lookups.centroids),
            lookups.polygons,
        )

    def stored(self) -> Self:
        """Return a copy with `resolved` materialized, to avoid recomputing it on reuse."""
        return replace(self, resolved=materialize(self.resolved))

    @property
    def changes(self) -> DataFrame:
        """The rows to write back."""
        return build_change_set(self.resolved)

    @property
    def rejects(self) -> DataFrame:
        """The permits and shapes to log as errors."""
        return permit_rejects(self.resolved).union(shape_rejects(self.polygons))
