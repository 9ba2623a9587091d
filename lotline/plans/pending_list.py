"""Incrementally maintain the pending permit list as permits are issued, voided and inspected."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.operators import project_counts
from lotline.operators.eligibility import PENDING_COLUMNS, stale_permits
from lotline.operators.locations import changed_permits
from lotline.plans.journal import Change
from lotline.plans.open_projects import compute_count_changes, open_counts_journal
from lotline.plans.outputs import Outputs
from lotline.plans.standing import MaterializedLookups
from lotline.rules import DEFAULT_RULES, EligibilityRules
from lotline.session import run_concurrently
from lotline.sources.keyed import TOMBSTONE_COLUMN
from lotline.sources.schemas import BASE_PERMIT, INSPECTION_TYPE, STATUS_TABLES
from lotline.sources.scratch import materialize, materialize_if_any, scratch_scope
from lotline.sources.tables import read_table, read_tables

_CHANGE_KEY = ["change_id", "source"]


class PendingList:
    """Maintains `pending`, `open_projects` and the underlying `project_counts` in an output folder.

    The initial load counts the master, associated and inspection rows in `input_dir`, which are never read again.
    If the feeds start from a different snapshot of those three tables, pass that snapshot as `history` instead.
    Permits come from the published table. If another job has modified it, the constructor rebuilds the list.
    """

    def __init__(
        self,
        outputs: Outputs,
        input_dir: str,
        rules: EligibilityRules = DEFAULT_RULES,
        history: Sequence[DataFrame] | None = None,
    ):
        self._outputs = outputs
        self._input_dir = input_dir
        self._rules = rules
        self._journal = open_counts_journal(outputs, "pending_list", rules)
        spark, permits = outputs.spark, outputs.permits()
        with scratch_scope(spark):
            if not self._journal.is_started:
                history = history or read_tables(spark, input_dir, *STATUS_TABLES)
                _, count_changes = run_concurrently(
                    spark,
                    lambda: permits.create_if_missing(
                        lambda: read_table(spark, input_dir, BASE_PERMIT)
                    ),
                    lambda: self._counted(
                        *(df.selectExpr("*", "1L AS weight") for df in history)
                    ),
                )
                self._journal.commit(
                    self._with_list(count_changes),
                    rules=repr(rules),
                    permits_version=permits.version,
                )
            elif self._journal.state["permits_version"] != permits.version:
                pending_change = Change(
                    self._pending_among(outputs.keyed("open_projects").read()),
                    self.read(),
                )
                self._journal.commit(
                    {"pending": pending_change}, permits_version=permits.version
                )

    def read(self) -> DataFrame:
        """Return `base_id, parcel_no, lookup_key` for the currently pending permits."""
        return self._outputs.keyed("pending").read()

    def apply(self, changes: DataFrame) -> None:
        """Apply a materialized batch of changes, re-evaluating only the affected projects.

        Each change has a `source` table name, a `change_id`, and `before` and `after` images in a struct named after
        that table. Changes are deduplicated by source and id, so redeliveries and replays are idempotent.
        """
        with scratch_scope(self._outputs.spark):
            if not (new_changes := self._unseen(changes)).isEmpty():
                signed_dfs = (
                    project_counts.to_signed_rows(new_changes.select(f"{table.name}.*"))
                    for table in STATUS_TABLES
                )
                processed = {"counts/changes": Change(new_changes.select(*_CHANGE_KEY))}
                self._journal.commit(
                    self._with_list(self._counted(*signed_dfs)) | processed
                )

    def locate(self, run_at: datetime | None = None) -> None:
        """Geocode the pending permits. Matched permits are saved and removed from the list in one commit."""
        run_at = run_at or datetime.now()
        permits = self._outputs.permits()
        errors = self._outputs.errors(run_at)
        with errors.logging_failure(), scratch_scope(self._outputs.spark):
            if (pending := materialize_if_any(self.read())) is None:
                return
            geocoding = MaterializedLookups(
                self._outputs, self._input_dir, self._rules
            ).locate(pending)
            errors.record_new(geocoding.rejects)
            if not (changes := geocoding.changes).isEmpty():
                updated = changed_permits(
                    permits.look_up(changes).select(*BASE_PERMIT.columns),
                    changes,
                    run_at,
                )
                self._journal.commit(
                    {
                        "base_permit": Change(updated),
                        "pending": _build_pending_change(pending.limit(0), changes),
                    }
                )
                self._journal.commit(
                    {}, permits_version=self._outputs.permits().version
                )

    def _unseen(self, changes: DataFrame) -> DataFrame:
        """Deduplicate materialized changes and drop those already processed, comparing change keys only."""
        validated = changes.filter(
            "assert_true(change_id IS NOT NULL, 'a change has no change_id') IS NULL"
        )
        ids = validated.selectExpr(*_CHANGE_KEY, "false AS is_seen")
        if (processed := self._outputs.keyed("counts/changes")).exists:
            ids = ids.union(
                processed.look_up(changes, exact=False).selectExpr(
                    *_CHANGE_KEY, "true AS is_seen"
                )
            )
        id_counts = ids.groupBy(*_CHANGE_KEY).agg(
            F.expr("count(*) AS n"), F.expr("any(is_seen) AS is_seen")
        )
        if (duplicates := materialize_if_any(id_counts.filter("n > 1"))) is None:
            return changes
        deduped = changes.join(
            duplicates.filter("NOT is_seen"), _CHANGE_KEY, "left_semi"
        ).dropDuplicates(_CHANGE_KEY)
        return materialize(
            changes.join(duplicates, _CHANGE_KEY, "left_anti").unionByName(deduped)
        )

    def _counted(
        self, masters: DataFrame, assocs: DataFrame, inspections: DataFrame
    ) -> dict[str, Change]:
        """Compute changes to the count tables and `open_projects` from signed rows."""
        inspection_types = read_table(
            self._outputs.spark, self._input_dir, INSPECTION_TYPE
        )
        final_deltas = project_counts.compute_final_deltas(
            inspections, inspection_types, self._rules
        )
        return compute_count_changes(
            self._journal, masters, assocs, final_deltas, self._rules
        )

    def _with_list(self, count_changes: dict[str, Change]) -> dict[str, Change]:
        """Add the change for the `pending` table. Only projects that open or close affect the list."""
        status_changes = count_changes["open_projects"].rows
        to_add = self._pending_among(status_changes.filter(f"NOT {TOMBSTONE_COLUMN}"))
        return count_changes | {
            "pending": _build_pending_change(
                to_add, status_changes.filter(TOMBSTONE_COLUMN)
            )
        }

    def _pending_among(self, open_projects: DataFrame) -> DataFrame:
        return stale_permits(self._outputs.permits().look_up(open_projects)).select(
            *PENDING_COLUMNS
        )


def _build_pending_change(to_add: DataFrame, to_remove: DataFrame) -> Change:
    """Build a pending list change with upserts for `to_add` and tombstones for `to_remove`."""
    tombstones = to_remove.select("base_id", F.lit(True).alias(TOMBSTONE_COLUMN))
    return Change(
        to_add.withColumn(TOMBSTONE_COLUMN, F.lit(False)).unionByName(
            tombstones, allowMissingColumns=True
        )
    )
