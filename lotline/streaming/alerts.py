"""Streaming jobs that queue backlog alerts, from either per-recipient checks or the live backlog."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lotline.operators.alerts import gate_checks
from lotline.plans.backlog import open_outbox, queue_alerts
from lotline.plans.live_backlog import LiveBacklog
from lotline.plans.outputs import Outputs
from lotline.rules import DEFAULT_POLICY, DEFAULT_RULES, AlertPolicy, EligibilityRules
from lotline.sources.schemas import BACKLOG_CHECK, PERMIT_EDIT
from lotline.streaming.feeds import Feed, ticks


def start_backlog_alerts(
    spark: SparkSession,
    feed: Feed,
    input_dir: str,
    output_dir: str,
    policy: AlertPolicy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Queue at most one email per recipient and time slot in the published `outbox`.

    The outbox is the only state, so emails already queued by a batch check are not duplicated either.
    """

    def process_batch(due_checks_df: DataFrame, _batch_id: int) -> None:
        queue_alerts(open_outbox(spark, input_dir, output_dir), due_checks_df, policy)

    return feed.start(
        gate_checks(feed.read(spark, BACKLOG_CHECK), policy).filter("due"),
        process_batch,
    )


def start_live_backlog(
    spark: SparkSession,
    feed: Feed,
    input_dir: str,
    output_dir: str,
    recipient: str,
    policy: AlertPolicy = DEFAULT_POLICY,
    rules: EligibilityRules = DEFAULT_RULES,
    clock: Callable[[], datetime] | None = None,
) -> StreamingQuery:
    """Maintain the `LiveBacklog` from the `permit_edit` feed, and queue an email for each slot with an alert due.

    Edits should arrive in `received_at` order; each one finalizes the slots before it. To keep an idle feed from
    delaying alerts, pass a `clock`, such as the local time minus the feed's usual lag: whenever a batch has no
    edits, the slots before that time are finalized. If the feed ends instead, call `LiveBacklog.finish_day`.
    """
    open_backlog = partial(
        LiveBacklog, Outputs(spark, output_dir), input_dir, recipient, policy, rules
    )
    open_backlog()

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        edits_df = batch_df.dropna(subset="edit_id").select(*PERMIT_EDIT.columns)
        if clock and edits_df.isEmpty():
            open_backlog().advance(clock())
        else:
            open_backlog().apply(edits_df)

    stream_df = feed.read(spark, PERMIT_EDIT)
    return feed.start(
        (
            stream_df.unionByName(ticks(spark), allowMissingColumns=True)
            if clock
            else stream_df
        ),
        process_batch,
    )
