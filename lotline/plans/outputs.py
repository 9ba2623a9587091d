"""Access to the shared output folder, which holds one published table per name."""

import traceback
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.times import timestamp_ntz_literal
from lotline.rules import APPLICATION
from lotline.sources.keyed import KeyedTable
from lotline.sources.published import VersionedManifest, PublishedTable
from lotline.sources.schemas import ADDRESS_SITE, BASE_PERMIT, PARCEL_SHAPE, TableSchema
from lotline.sources.scratch import materialize_if_any
from lotline.sources.tables import MapLayers, SourceError, read_table

# Key columns for each table that supports upserts or key lookups.
TABLE_KEYS = {
    "address_lookup": ["lookup_key"],
    "address_points": ["lookup_key"],
    "address_sites": ["lookup_key", "object_id"],
    "awaited_by_number": ["permit_no", "base_id"],
    "awaited_by_project": ["base_id", "permit_no"],
    "backlog_permits": ["base_id"],
    "backlog_slots": ["slot"],
    "base_permit": ["base_id"],
    "centroid_lookup": ["pin"],
    "closures": ["base_id"],
    "copies/assoc_permit": ["row_digest"],
    "copies/inspection": ["row_digest"],
    "copies/inspection_type": ["code"],
    "copies/master_permit": ["row_digest"],
    "counts/changes": ["change_id", "source"],
    "counts/files": ["path"],
    "counts/finals": ["permit_no"],
    "counts/holdings": ["permit_no", "base_id"],
    "counts/projects": ["base_id"],
    "edit_bursts": ["base_id", "first_at"],
    "edit_locations": ["base_id"],
    "edit_slots": ["base_id", "slot"],
    "edit_tallies": ["edit_day", "edit_id"],
    "edited_addresses": ["lookup_key"],
    "edited_parcels": ["pin"],
    "first_finals": ["permit_no"],
    "lookups/addresses": ["lookup_key"],
    "lookups/centroids": ["pin"],
    "lookups/open_projects": ["base_id"],
    "lookups/unreadable_shapes": ["pin", "shape_id"],
    "open_projects": ["base_id"],
    "parcel_centroids": ["pin"],
    "parcel_polygons": ["pin", "shape_id", "polygon_no"],
    "parcel_tiles": ["pin", "tile"],
    "pending": ["base_id"],
    "pin_lookup": ["parcel_no"],
    "shape_quarantine": ["shape_id"],
    "shape_states": ["shape_id"],
    "site_edit_quarantine": ["edit_id"],
    "site_states": ["object_id"],
    "tile_polygons": ["tile", "shape_id", "polygon_no"],
    "watch/address_site": ["object_id"],
    "watch/edited_places": ["place", "layer"],
    "watch/parcel_shape": ["shape_id"],
}

_REJECT = ["source", "record_key", "reason"]


@dataclass(frozen=True)
class Outputs:
    """Opens the tables in an output folder at their latest version."""

    spark: SparkSession
    folder: str

    def publication(self, name: str) -> VersionedManifest:
        """Open a versioned output with a custom file layout."""
        return VersionedManifest(self.spark, f"{self.folder}/{name}")

    def table(self, name: str) -> PublishedTable:
        """Open a table that supports overwrites and appends."""
        return PublishedTable(self.spark, f"{self.folder}/{name}")

    def keyed(self, name: str) -> KeyedTable:
        """Open a keyed table, which also supports upserts."""
        return KeyedTable(self.spark, f"{self.folder}/{name}", TABLE_KEYS[name])

    def built_once(self, name: str, build: Callable[[], DataFrame]) -> KeyedTable:
        """Open a keyed table, initializing it from `build` if it has no published version."""
        table = self.keyed(name)
        if not table.exists:
            table.replace(build())
        return table

    def permits(self) -> KeyedTable:
        """Open the permit table, which includes the stored locations."""
        return self.keyed("base_permit")

    def continues_published(self, from_published: bool | None) -> bool:
        """Return whether to start from the published permit table. If unspecified, use it when it exists."""
        return self.permits().exists if from_published is None else from_published

    def starting_permits(
        self, input_dir: str, from_published: bool | None = None
    ) -> DataFrame:
        """Read a job's initial permits from either the published table or `input_dir`."""
        if self.continues_published(from_published):
            return self.permits().read().select(*BASE_PERMIT.columns)
        return read_table(self.spark, input_dir, BASE_PERMIT)

    def starting_layers(self, input_dir: str) -> MapLayers:
        """Read each map layer with the map office's edits applied in this folder, falling back to `input_dir`.

        An address layer maintained by a stream takes precedence over one produced by a batch merge.
        """

        def read_current_layer(
            state_table: str, schema: TableSchema, fallback: DataFrame
        ) -> DataFrame:
            states = self.keyed(state_table)
            return (
                states.read().filter("NOT deleted") if states.exists else fallback
            ).select(*schema.columns)

        input_layers = MapLayers.read(self.spark, input_dir)
        merged = self.table(ADDRESS_SITE.name)
        return MapLayers(
            read_current_layer(
                "site_states",
                ADDRESS_SITE,
                merged.read() if merged.exists else input_layers.address_site,
            ),
            read_current_layer("shape_states", PARCEL_SHAPE, input_layers.parcel_shape),
        )

    def errors(self, run_at: datetime) -> "RunErrors":
        """Return the error log for a single run."""
        return RunErrors(self, run_at)


@dataclass(frozen=True)
class RunErrors:
    """Reads and writes one run's rows in the append-only `errors` table.

    Each row describes a rejected record or a run failure. Only run failures have a `detail`.
    """

    outputs: Outputs
    run_at: datetime

    def read(self) -> DataFrame:
        """Return the errors logged for this run."""
        return (
            self.outputs.table("errors")
            .read()
            .filter(F.col("run_at") == timestamp_ntz_literal(self.run_at))
        )

    def record(self, rejects: DataFrame, detail: str | None = None) -> None:
        """Append `source, record_key, reason` rows, skipping those logged by an earlier attempt of this run."""
        if self.outputs.table("errors").exists:
            rejects = rejects.join(self.read(), _REJECT, "left_anti")
        self._append(rejects, detail)

    def record_new(self, rejects: DataFrame) -> None:
        """Append rows not yet logged by any run. Used by streams, where a replay gets a new run timestamp."""
        table = self.outputs.table("errors")
        new_rejects = materialize_if_any(
            rejects.join(table.read(), _REJECT, "left_anti")
            if table.exists
            else rejects
        )
        if new_rejects is not None:
            self._append(new_rejects)

    def _append(self, rejects: DataFrame, detail: str | None = None) -> None:
        self.outputs.table("errors").append(
            rejects.select(
                F.lit(APPLICATION).alias("application"),
                *_REJECT,
                timestamp_ntz_literal(self.run_at).alias("run_at"),
                F.lit(detail).cast("string").alias("detail"),
            )
        )

    @contextmanager
    def logging_failure(self) -> Iterator[None]:
        """Log any unhandled exception in the block with its stack trace, then re-raise it."""
        try:
            yield
        except Exception as error:
            source, reason = (
                (error.table, "read_failed")
                if isinstance(error, SourceError)
                else ("run", "run_failed")
            )
            failure = {
                "source": source,
                "record_key": type(error).__name__,
                "reason": reason,
            }
            failure_df = self.outputs.spark.range(1).select(
                *(F.lit(value).alias(name) for name, value in failure.items())
            )
            self.record(failure_df, detail=traceback.format_exc())
            raise
