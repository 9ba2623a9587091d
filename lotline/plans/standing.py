"""Lookup tables persisted across runs so that jobs do not have to rescan the source tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from lotline.functions.wkt import is_unreadable
from lotline.geometry.centroids import parcel_centroids
from lotline.geometry.ground import build_parcel_footprints
from lotline.geometry.shapes import load_polygons, filter_referenced_shapes
from lotline.operators.addresses import address_points
from lotline.operators.eligibility import is_recent, project_status, stale_permits
from lotline.operators.locations import resolve_locations
from lotline.plans.deliveries import refresh_open_projects
from lotline.plans.lookups import Geocoding
from lotline.plans.outputs import Outputs
from lotline.rules import DEFAULT_RULES, EligibilityRules
from lotline.session import run_concurrently
from lotline.sources.files import Folder
from lotline.sources.keyed import KeyedTable
from lotline.sources.schemas import (
    ADDRESS_SITE,
    BASE_PERMIT,
    INSPECTION_TYPE,
    PARCEL_SHAPE,
    STATUS_TABLES,
    TableSchema,
)
from lotline.sources.scratch import materialize
from lotline.sources.tables import (
    PermitTables,
    fingerprint_tables,
    read_table,
    table_path,
)


@dataclass(frozen=True)
class MaterializedLookups:
    """Materialized lookup tables for open projects, address points and parcel centroids.

    If a streaming job maintains one of these tables in the output directory, it is used as is and never rebuilt.
    Otherwise, each table is built on first use and rebuilt when its sources change.
    """

    outputs: Outputs
    input_dir: str
    rules: EligibilityRules = DEFAULT_RULES

    def pending_permits(self, from_published: bool | None = None) -> DataFrame:
        """Return the pending rows of `starting_permits`. A bucketed published table is read without a shuffle."""
        open_projects = self.open_projects().read()
        if self.outputs.continues_published(from_published):
            return stale_permits(
                self.outputs.permits()
                .look_up(open_projects)
                .select(*BASE_PERMIT.columns)
            )
        permits = read_table(self.outputs.spark, self.input_dir, BASE_PERMIT)
        return stale_permits(permits.join(open_projects, "base_id", "left_semi"))

    def locate(self, permits: DataFrame, only_open: bool = False) -> Geocoding:
        """Geocode materialized permits that have a `lookup_key`, reading only the buckets that contain their keys."""
        keys = permits.withColumnRenamed("parcel_no", "pin")
        selected_permits, addresses, (centroids, unreadable_shapes) = run_concurrently(
            self.outputs.spark,
            lambda: (
                permits.join(self.open_projects().look_up(keys), "base_id")
                if only_open
                else permits
            ),
            lambda: self.addresses().look_up(keys),
            lambda: self._parcels(keys),
        )
        resolved = materialize(
            resolve_locations(selected_permits, addresses, centroids)
        )
        return Geocoding(
            resolved, filter_referenced_shapes(unreadable_shapes, resolved)
        )

    def open_projects(self) -> KeyedTable:
        """Return a table with the `base_id` of every open project.

        Fully overwritten sources are aggregated in a single pass. Once their file count grows, this switches to
        incremental counts, which cost more on the first run but read only new files after that.
        """
        if (live_table := self.outputs.keyed("open_projects")).exists:
            return live_table
        table = self.outputs.keyed("lookups/open_projects")
        fingerprint = f"{self._edition(*STATUS_TABLES, INSPECTION_TYPE)} {self.rules}"
        if table.notes.get("edition") != fingerprint:
            spark = self.outputs.spark
            n_files = sum(
                Folder(spark, table_path(self.input_dir, source)).n_files()
                for source in STATUS_TABLES
            )
            if n_files > table.notes.get("n_files", n_files):
                return refresh_open_projects(self.outputs, self.input_dir, self.rules)
            status = project_status(
                PermitTables.read(spark, self.input_dir), self.rules
            )
            recent_projects = status.filter(is_recent("issued_at", self.rules))
            table.replace(
                recent_projects.select("base_id"), edition=fingerprint, n_files=n_files
            )
        return table

    def addresses(self) -> KeyedTable:
        """Return the `address_points` table for the current address layer."""
        if (live_table := self.outputs.keyed("address_points")).exists:
            return live_table
        table = self.outputs.keyed("lookups/addresses")
        fingerprint = self.outputs.table(ADDRESS_SITE.name).version or self._edition(
            ADDRESS_SITE
        )
        if table.notes.get("edition") != fingerprint:
            table.replace(
                address_points(
                    self.outputs.starting_layers(self.input_dir).address_site
                ),
                edition=fingerprint,
            )
        return table

    def _parcels(self, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the centroids and unreadable shapes for the pins in `keys`. The shapes may include other pins."""
        if self.outputs.keyed("shape_states").exists:
            quarantined_shapes = (
                self.outputs.keyed("shape_quarantine")
                .read()
                .withColumnRenamed("reason", "status")
            )
            return (
                self.outputs.keyed("parcel_centroids").look_up(keys),
                quarantined_shapes,
            )
        centroids, unreadable_shapes = (
            self.outputs.keyed(f"lookups/{name}")
            for name in ("centroids", "unreadable_shapes")
        )
        fingerprint = self._edition(PARCEL_SHAPE)
        if any(
            table.notes.get("edition") != fingerprint
            for table in (centroids, unreadable_shapes)
        ):
            polygons = load_polygons(
                read_table(self.outputs.spark, self.input_dir, PARCEL_SHAPE)
            )
            invalid_shapes = (
                polygons.filter(is_unreadable())
                .select("pin", "shape_id", "status")
                .dropna()
            )
            run_concurrently(
                self.outputs.spark,
                lambda: centroids.replace(
                    parcel_centroids(build_parcel_footprints(polygons)),
                    edition=fingerprint,
                ),
                lambda: unreadable_shapes.replace(invalid_shapes, edition=fingerprint),
            )
        return centroids.look_up(keys), unreadable_shapes.look_up(keys)

    def _edition(self, *sources: TableSchema) -> str:
        return fingerprint_tables(self.outputs.spark, self.input_dir, *sources)
