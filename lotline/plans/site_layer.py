"""Incrementally maintain the address layer and its lookup table as sites are added, moved, renumbered or deleted."""

from datetime import datetime

from pyspark.sql import DataFrame

from lotline.operators.addresses import get_keyed_sites, get_latest_points
from lotline.operators.edits import quarantined_site_edits, site_changes, winning_edits
from lotline.plans.journal import Change, Journal
from lotline.plans.outputs import Outputs
from lotline.plans.relocation import relocate_permits
from lotline.sources.schemas import ADDRESS_SITE
from lotline.sources.scratch import materialize, scratch_scope
from lotline.sources.tables import read_table

_POINT_COLUMNS = ("lookup_key", "x", "y")
_DEFAULT_EDIT_COLUMNS = (
    "CAST(NULL AS BIGINT) AS edit_id",
    "CAST(NULL AS TIMESTAMP_NTZ) AS edited_at",
    "false AS deleted",
)


class SiteLayer:
    """Maintains `address_points` and its supporting tables in an output folder.

    `site_states` holds the latest state of each site and serves as the address layer for the folder's other jobs.
    Deleted sites remain as tombstones so that older, late-arriving edits cannot restore them. `address_sites` indexes
    the sites by lookup key. The tables are initialized on first use from the folder's merged layer, falling back to
    `input_dir`. Edited addresses are queued in `edited_addresses`, with their previous point, until their permits
    are re-geocoded.
    """

    def __init__(self, outputs: Outputs, input_dir: str):
        self._outputs = outputs
        self._input_dir = input_dir
        self._journal = Journal(outputs, "address_points")
        if not self._journal.is_started:
            merged = outputs.table(ADDRESS_SITE.name)
            sites = (
                merged.read()
                if merged.exists
                else read_table(outputs.spark, input_dir, ADDRESS_SITE)
            )
            sites = sites.selectExpr(*ADDRESS_SITE.columns, *_DEFAULT_EDIT_COLUMNS)
            keyed_sites = _get_active_keyed_sites(
                outputs.keyed("site_states").create_if_missing(lambda: sites)
            )
            tables = {
                "address_sites": keyed_sites,
                "address_points": get_latest_points(keyed_sites),
                "edited_addresses": keyed_sites.select(*_POINT_COLUMNS).limit(0),
            }
            with scratch_scope(outputs.spark):
                self._journal.commit({name: Change(df) for name, df in tables.items()})

    def apply(self, validated_edits: DataFrame) -> None:
        """Apply a materialized batch from `check_site_edits`, recomputing only its sites' old and new lookup keys."""
        open_table = self._outputs.keyed
        with scratch_scope(self._outputs.spark):
            before = open_table("site_states").look_up(validated_edits)
            versions = materialize(
                site_changes(validated_edits).select(*before.columns).union(before)
            )
            latest = winning_edits(versions, "object_id")
            affected = _get_active_keyed_sites(versions)
            unedited_sites = (
                open_table("address_sites")
                .look_up(affected)
                .join(versions, "object_id", "left_anti")
            )

            queued_keys = (
                open_table("edited_addresses").look_up(affected).select("lookup_key")
            )
            old_points = (
                open_table("address_points").look_up(affected).select(*_POINT_COLUMNS)
            )
            to_enqueue = (
                affected.select("lookup_key")
                .subtract(queued_keys)
                .join(old_points, "lookup_key", "left")
            )
            self._journal.commit(
                {
                    "site_edit_quarantine": Change(
                        quarantined_site_edits(validated_edits)
                    ),
                    "site_states": Change(latest),
                    "address_sites": Change(_get_active_keyed_sites(latest), affected),
                    "address_points": Change(
                        get_latest_points(
                            unedited_sites.unionByName(_get_active_keyed_sites(latest))
                        ),
                        affected,
                    ),
                    "edited_addresses": Change(to_enqueue),
                }
            )

    def relocate(self, run_at: datetime | None = None) -> None:
        """Run `relocate_permits` for addresses whose point was added, moved or removed since the last call.

        Edits that cancel out have no effect, so the result does not depend on how they were batched.
        """
        relocate_permits(
            self._outputs,
            self._input_dir,
            self._journal,
            "address",
            self._moved,
            run_at,
        )

    def _moved(self, queued_edits: DataFrame) -> DataFrame:
        points = self._outputs.keyed("address_points").look_up(queued_edits)
        joined = queued_edits.join(
            points.selectExpr("lookup_key", "x AS new_x", "y AS new_y"),
            "lookup_key",
            "left",
        )
        return materialize(
            joined.filter("NOT (x <=> new_x AND y <=> new_y)").select("lookup_key")
        )


def _get_active_keyed_sites(states: DataFrame) -> DataFrame:
    return get_keyed_sites(states.filter("NOT deleted")).select(
        "lookup_key", "object_id", "x", "y"
    )
