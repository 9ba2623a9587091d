"""Atomic commits across multiple keyed tables, for jobs whose tables must stay consistent with each other."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.plans.outputs import Outputs
from lotline.session import map_concurrently
from lotline.sources.keyed import TOMBSTONE_COLUMN


@dataclass(frozen=True)
class Change:
    """`rows` to upsert into a keyed table. Keys in `touched` that have no matching row are deleted.

    Rows that flag deletes in `TOMBSTONE_COLUMN` do not need `touched`, which saves a join.
    """

    rows: DataFrame
    touched: DataFrame | None = None


class Journal:
    """Write-ahead log: a commit stages all its parts and records them here before adding them to their tables.

    Opening the journal rolls forward a commit that was interrupted after being recorded. The job therefore always
    sees its tables, and its small `state`, as of a commit boundary.
    """

    def __init__(self, outputs: Outputs, job_name: str):
        self._outputs = outputs
        self._entries = outputs.publication(f"journals/{job_name}")
        self._complete()

    @property
    def is_started(self) -> bool:
        """Whether the journal has at least one commit."""
        return self._entries.exists

    @property
    def state(self) -> dict[str, Any]:
        """The job state committed along with the table changes."""
        return self._entries.notes.get("state", {})

    def look_up(
        self, name: str, keys: DataFrame, template: DataFrame, exact: bool = True
    ) -> DataFrame:
        """Look up `keys` in a job table. Before the first commit, return no rows, with the schema of `template`."""
        return (
            self._outputs.keyed(name).look_up(keys, exact)
            if self.is_started
            else template.limit(0)
        )

    def commit(self, changes: Mapping[str, Change], **state: Any) -> None:
        """Atomically apply the changes to the named tables and set the given state values."""

        def stage_table(name: str) -> tuple[str, str, dict]:
            table = self._outputs.keyed(name)
            change = changes[name]
            flagged = (
                change.rows
                if TOMBSTONE_COLUMN in change.rows.columns
                else change.rows.withColumn(TOMBSTONE_COLUMN, F.lit(False))
            )
            if change.touched is not None:
                affected_keys = change.touched.select(*table.key).distinct()
                flagged = flagged.join(affected_keys, table.key, "full").fillna(
                    {TOMBSTONE_COLUMN: True}
                )
            # The first commit is the initial load, so tables are sized from their input and written only once.
            part = (
                table.stage_changes(flagged)
                if self.is_started
                else table.stage(flagged)
            )
            return name, part, change.rows.drop(TOMBSTONE_COLUMN).schema.jsonValue()

        staged = map_concurrently(self._outputs.spark, stage_table, changes)
        self._entries.publish([], state=self.state | state, staged=staged)
        self._complete()

    def _complete(self) -> None:
        if staged := self._entries.notes.get("staged"):
            for name, part, schema in staged:
                if part not in (table := self._outputs.keyed(name)).parts:
                    table.add_part(part, schema=schema)
            self._entries.publish([], state=self.state)
