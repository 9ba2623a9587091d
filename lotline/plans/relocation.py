"""Re-geocode the permits in an output folder after edits to one of its map layers."""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from lotline.operators.locations import changed_permits
from lotline.operators.map_changes import current_permits_at, has_other_point
from lotline.operators.rejects import orphaned_permit_rejects
from lotline.plans.journal import Change, Journal
from lotline.plans.outputs import Outputs
from lotline.plans.standing import MaterializedLookups
from lotline.sources.schemas import BASE_PERMIT
from lotline.sources.scratch import materialize, materialize_if_any, scratch_scope
from lotline.sources.tables import read_table

# Maps each location source to the table that queues its edited addresses or pins for re-geocoding.
PENDING_EDIT_TABLES = {"address": "edited_addresses", "parcel": "edited_parcels"}


def relocate_permits(
    outputs: Outputs,
    input_dir: str,
    journal: Journal,
    source: str,
    get_changed_keys: Callable[[DataFrame], DataFrame],
    run_at: datetime | None = None,
) -> None:
    """Re-geocode every permit, open or not, whose stored point from `source` was invalidated by queued edits.

    The regular run handles stale permits but never detects these. A permit that no longer has a match keeps its
    location and is logged as `address_gone` or `parcel_gone`. Permits are saved and their edits dequeued in one
    commit to the layer's `journal`, so retries neither lose nor repeat updates. Finding the affected permits takes
    one full scan of the permit table, which is keyed by id.

    Args:
        get_changed_keys: Maps the queued rows (see `PENDING_EDIT_TABLES`) to a single-column DataFrame of the
            addresses or pins to check.
    """
    run_at = run_at or datetime.now()
    spark = outputs.spark
    permits = outputs.permits()
    errors = outputs.errors(run_at)
    edit_queue = outputs.keyed(PENDING_EDIT_TABLES[source])
    with errors.logging_failure(), scratch_scope(spark):
        existing_permits = permits.create_if_missing(
            lambda: read_table(spark, input_dir, BASE_PERMIT)
        )
        if (
            not edit_queue.exists
            or (queued_edits := materialize_if_any(edit_queue.read())) is None
        ):
            return
        affected = materialize(
            current_permits_at(existing_permits, source, get_changed_keys(queued_edits))
        )
        geocoding = MaterializedLookups(outputs, input_dir).locate(affected)
        relocated = replace(
            geocoding, resolved=geocoding.resolved.filter(has_other_point(source))
        )
        errors.record_new(
            relocated.rejects.union(
                orphaned_permit_rejects(relocated.resolved, f"{source}_gone")
            )
        )
        table_changes = {
            PENDING_EDIT_TABLES[source]: Change(queued_edits.limit(0), queued_edits)
        }
        if not (changes := relocated.changes).isEmpty():
            updated = changed_permits(
                permits.look_up(changes).select(*BASE_PERMIT.columns), changes, run_at
            )
            table_changes[BASE_PERMIT.name] = Change(updated)
        journal.commit(table_changes)
