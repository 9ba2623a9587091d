"""Incrementally maintain the backlog of unlocatable permits from clerk edits, and queue its scheduled alerts."""

from collections.abc import Mapping
from datetime import datetime, time, timedelta
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.times import timestamp_ntz_literal
from lotline.operators.alerts import gate_checks, new_messages
from lotline.operators.backlog import backlog_at, slots_between, compute_slot_states
from lotline.operators.eligibility import PENDING_COLUMNS, stale_permits
from lotline.operators.locations import is_located
from lotline.operators.partitioning import skew_join
from lotline.plans.backlog import open_outbox, queue_alerts
from lotline.plans.journal import Change, Journal
from lotline.plans.outputs import Outputs
from lotline.plans.standing import MaterializedLookups
from lotline.rules import DEFAULT_POLICY, DEFAULT_RULES, AlertPolicy, EligibilityRules
from lotline.sources.schemas import STORED_INPUTS
from lotline.sources.scratch import materialize, scratch_scope

_SLOT_COLUMNS = (
    "slot timestamp_ntz, backlog bigint, due boolean, queued boolean, recipient string"
)


class LiveBacklog:
    """Maintains an output folder's `backlog_slots` table: each finalized `slot` with `backlog`, `due` and `queued`.

    `backlog_permits` holds the winning edit for each open project and whether it leaves the permit unresolved.
    It is initialized from a snapshot of the permits on first use; the open projects and stored inputs stay fixed.
    The watermark (`clock`) is the maximum `received_at`. Slots start on the day of the first edit.
    """

    def __init__(
        self,
        outputs: Outputs,
        input_dir: str,
        recipient: str,
        policy: AlertPolicy = DEFAULT_POLICY,
        rules: EligibilityRules = DEFAULT_RULES,
    ):
        self._spark = outputs.spark
        self._outputs = outputs
        self._input_dir = input_dir
        self._recipient, self._policy = recipient, policy
        self._journal = Journal(outputs, "live_backlog")
        self._lookups = MaterializedLookups(outputs, input_dir, rules)
        if not self._journal.is_started:
            with scratch_scope(self._spark):
                self._start()
        self._queue_mail()

    @property
    def size(self) -> int:
        """The number of unresolved permits after all edits applied so far."""
        return self._journal.state["backlog"]

    def apply(self, edits: DataFrame) -> None:
        """Apply a materialized batch of `permit_edit` rows and finalize the slots the watermark has passed.

        Superseded and duplicate edits have no effect. A late edit, arriving after its slot was finalized,
        takes effect from the next slot.
        """
        earliest, latest = edits.agg(F.min("received_at"), F.max("received_at")).first()
        if latest is None:
            return
        with scratch_scope(self._spark):
            existing = materialize(
                self._outputs.keyed("backlog_permits").look_up(edits)
            )
            flagged = self._judged(
                skew_join(edits, existing.select("base_id", *STORED_INPUTS), "base_id")
            )
            slot_states = materialize(
                compute_slot_states(flagged, existing, self._policy)
            )
            winning_edits = slot_states.groupBy("base_id").agg(
                F.max("winner").alias("winner")
            )
            permits = existing.drop("winner").join(winning_edits, "base_id")
            watermark, (delta,) = (
                max(latest, self._time("clock") or latest),
                slot_states.agg(F.sum("step")).first(),
            )
            state = {
                "backlog": self.size + (delta or 0),
                "clock": watermark.isoformat(),
            }
            self._decide(
                earliest,
                watermark,
                slot_states,
                {"backlog_permits": Change(permits)},
                **state,
            )

    def advance(self, now: datetime) -> None:
        """Finalize the slots before `now`, assuming all edits up to that time have arrived."""
        since = self._time("decided_before")
        if (
            since is None
            or not slots_between(self._spark, since, now, self._policy).isEmpty()
        ):
            with scratch_scope(self._spark):
                self._decide(
                    now, now, self._no_rows("slot timestamp_ntz, step int"), {}
                )

    def finish_day(self) -> None:
        """Finalize the remaining slots on the day of the last edit, if any, once the feed has ended."""
        if watermark := self._time("clock"):
            self.advance(_midnight(watermark) + timedelta(days=1))

    def _start(self) -> None:
        open_outbox(self._spark, self._input_dir, self._outputs.folder)
        permits = self._outputs.starting_permits(self._input_dir)
        # Keep open projects that have no permit, since an edit may insert one.
        permits = self._lookups.open_projects().read().join(permits, "base_id", "left")
        unedited = permits.selectExpr(
            "*", "CAST(NULL AS TIMESTAMP_NTZ) AS edited_at", "0L AS edit_id"
        )
        winning_edit = F.struct("edited_at", "edit_id", "unresolved").alias("winner")
        flagged = materialize(
            self._judged(unedited).select("base_id", *STORED_INPUTS, winning_edit)
        )
        changes = {
            "backlog_permits": Change(flagged),
            "backlog_slots": Change(self._no_rows(_SLOT_COLUMNS)),
        }
        self._journal.commit(
            changes, backlog=flagged.filter("winner.unresolved").count()
        )

    def _judged(self, entries: DataFrame) -> DataFrame:
        """Flag open permits as `unresolved` (pending but unlocatable) based on their entries and stored inputs."""
        join_keys = ["base_id", "edit_id"]
        stale = materialize(
            stale_permits(entries).select(*PENDING_COLUMNS, "edit_id").distinct()
        )
        unlocated = (
            self._lookups.locate(stale)
            .resolved.filter(~is_located())
            .selectExpr(*join_keys, "true AS unresolved")
        )
        return entries.join(unlocated, join_keys, "left").fillna({"unresolved": False})

    def _decide(
        self,
        first: datetime,
        before: datetime,
        steps: DataFrame,
        changes: Mapping[str, Change],
        **state: Any,
    ) -> None:
        """Commit the changes and pending slots up to `before`, then queue their alerts (on restart if interrupted)."""
        since = self._time("decided_before") or _midnight(first)
        checks = backlog_at(
            slots_between(self._spark, since, before, self._policy), steps, self.size
        )
        checks = checks.select(
            F.lit(self._recipient).alias("recipient"),
            F.col("slot").alias("run_at"),
            "backlog",
        )
        evaluated_checks = gate_checks(checks, self._policy)
        messages = new_messages(
            evaluated_checks, self._outputs.table("outbox").read(), self._policy
        )
        slots = evaluated_checks.join(messages, ["recipient", "slot"], "left")
        slots = slots.selectExpr(
            "slot", "backlog", "due", "subject IS NOT NULL AS queued", "recipient"
        )
        timestamps = {
            "decided_before": max(since, before).isoformat(),
            "mail_since": since.isoformat(),
        }
        self._journal.commit(
            {**changes, "backlog_slots": Change(slots)}, **state, **timestamps
        )
        self._queue_mail()

    def _queue_mail(self) -> None:
        if since := self._time("mail_since"):
            slots = self._outputs.keyed("backlog_slots").read()
            slots = slots.filter(
                F.col("queued") & (F.col("slot") >= timestamp_ntz_literal(since))
            )
            if not slots.isEmpty():
                queue_alerts(self._outputs.table("outbox"), slots, self._policy)
            self._journal.commit({}, mail_since=None)

    def _no_rows(self, columns: str) -> DataFrame:
        return self._spark.range(0).selectExpr(
            f"inline(CAST(NULL AS array<struct<{columns}>>))"
        )

    def _time(self, name: str) -> datetime | None:
        iso_timestamp = self._journal.state.get(name)
        return iso_timestamp and datetime.fromisoformat(iso_timestamp)


def _midnight(timestamp: datetime) -> datetime:
    return datetime.combine(timestamp.date(), time())
