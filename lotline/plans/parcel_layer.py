"""Incrementally maintain the parcel layer and its lookup table as shapes are redrawn, reassigned or deleted."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.wkt import is_unreadable
from lotline.geometry.shapes import load_polygons
from lotline.geometry.tiles import (
    measure_tiles,
    assign_tiles,
    parcel_totals,
    tile_levels,
    with_levels,
)
from lotline.operators.partitioning import first_row_per_key
from lotline.plans.journal import Change, Journal
from lotline.plans.outputs import Outputs
from lotline.plans.relocation import relocate_permits
from lotline.session import map_concurrently
from lotline.sources.schemas import PARCEL_SHAPE
from lotline.sources.scratch import materialize, materialize_if_any, scratch_scope
from lotline.sources.tables import read_table

_IS_COUNTED = "status = 'ok' AND pin IS NOT NULL"


class ParcelLayer:
    """Maintains `parcel_centroids` and its supporting tables in an output folder.

    `shape_states` holds the latest edit per shape. Deleted shapes remain as tombstones so that older, late-arriving
    edits cannot restore them. `tile_polygons` holds the polygons per tile, and `parcel_tiles` the tile measurements.
    All are initialized on first use from `parcel_shape` in `input_dir`, and any edit supersedes those initial rows.
    Pins that gain or lose a shape are queued in `edited_parcels` until their permits are re-geocoded.
    """

    def __init__(self, outputs: Outputs, input_dir: str):
        self._outputs = outputs
        self._input_dir = input_dir
        self._journal = Journal(outputs, "parcel_layer")
        if not self._journal.is_started:
            shapes = read_table(outputs.spark, input_dir, PARCEL_SHAPE)
            states = _edits_to_states(
                shapes.selectExpr(
                    "*", "CAST(NULL AS BIGINT) AS version", "false AS deleted"
                )
            )
            with scratch_scope(outputs.spark):
                changes = self._changes_from(states.limit(0), states)
                self._journal.commit(
                    {
                        name: replace(change, touched=None)
                        for name, change in changes.items()
                    }
                )

    def apply(self, edits: DataFrame) -> None:
        """Apply a materialized batch of `SHAPE_EDIT` rows, keeping the highest version of each shape.

        Ties prefer deletions, then the lowest pin and WKT, so the result is independent of arrival order.
        """
        with scratch_scope(self._outputs.spark):
            before = materialize(self._outputs.keyed("shape_states").look_up(edits))
            versions = _edits_to_states(
                edits.dropna(subset=["shape_id", "version"])
            ).unionByName(before)
            latest = first_row_per_key(
                versions,
                ["shape_id"],
                [F.desc("version"), F.desc("deleted"), "pin", "wkt"],
            )
            if (after := materialize_if_any(latest.subtract(before))) is not None:
                changes = self._changes_from(
                    before.join(after, "shape_id", "left_semi"), after
                )
                queue_change = Change(
                    changes["parcel_centroids"].touched.select("pin").distinct()
                )
                self._journal.commit(changes | {"edited_parcels": queue_change})

    def relocate(self, run_at: datetime | None = None) -> None:
        """Run `relocate_permits` for parcels that have gained or lost a shape since the last call."""
        relocate_permits(
            self._outputs,
            self._input_dir,
            self._journal,
            "parcel",
            lambda pins: pins,
            run_at,
        )

    def _changes_from(self, before: DataFrame, after: DataFrame) -> dict[str, Change]:
        """Compute the change to each table from the `before` and `after` states of the edited shapes."""

        def look_up_existing(name: str, keys: DataFrame, like: DataFrame) -> DataFrame:
            df = self._journal.look_up(name, keys, like)
            return materialize(df) if self._journal.is_started else df

        removed, parsed = map_concurrently(
            self._outputs.spark, load_polygons, (before, after)
        )
        removed = removed.filter(_IS_COUNTED)
        added = parsed.filter(_IS_COUNTED)
        changed = removed.unionByName(added)

        # A parcel's level never decreases while it has shapes. An increase reassigns all its polygons to larger tiles.
        old_tiles = look_up_existing(
            "parcel_tiles",
            changed,
            like=assign_tiles(changed, tile_levels(changed)).select("pin", "tile"),
        )
        levels = tile_levels(added).union(old_tiles.select("pin", "tile.level"))
        levels = materialize(
            levels.filter("level > 0").groupBy("pin").agg(F.max("level").alias("level"))
        )
        undersized_tiles = with_levels(old_tiles, levels).filter("tile.level < level")
        affected_tiles = materialize(
            assign_tiles(changed, levels)
            .select("pin", "tile")
            .union(undersized_tiles.select("pin", "tile"))
        )

        tiled = assign_tiles(added, levels)
        old_polygons = look_up_existing("tile_polygons", affected_tiles, like=tiled)
        retained = with_levels(
            old_polygons.join(after, "shape_id", "left_anti"), levels
        )
        to_retile = retained.filter("tile.level < level AND is_first").select(
            *added.columns
        )
        unchanged = retained.filter("tile.level = level").drop("level")
        tiled = materialize(
            tiled.unionByName(assign_tiles(to_retile, levels)).unionByName(unchanged)
        )

        tile_metrics = materialize(measure_tiles(tiled))
        all_tiles = tile_metrics.unionByName(
            old_tiles.join(affected_tiles, "tile", "left_anti"),
            allowMissingColumns=True,
        )
        parse_errors = parsed.filter(is_unreadable()).selectExpr(
            "shape_id", "status AS reason"
        )
        return {
            "shape_states": Change(after),
            "shape_quarantine": Change(
                after.select(*PARCEL_SHAPE.columns).join(parse_errors, "shape_id"),
                after,
            ),
            "tile_polygons": Change(tiled, old_polygons),
            "parcel_tiles": Change(tile_metrics, affected_tiles),
            "parcel_centroids": Change(parcel_totals(all_tiles), affected_tiles),
        }


def _edits_to_states(edits: DataFrame) -> DataFrame:
    shape_exprs = (f"IF(deleted, NULL, {name}) AS {name}" for name in ("pin", "wkt"))
    return edits.selectExpr(
        "shape_id", *shape_exprs, "version", "deleted IS TRUE AS deleted"
    )
