"""Backlog alert job. It only queues messages in the outbox; delivery is handled externally."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lotline.operators.alerts import backlog_checks, gate_checks, new_messages
from lotline.plans.outputs import Outputs
from lotline.plans.standing import MaterializedLookups
from lotline.rules import DEFAULT_POLICY, DEFAULT_RULES, AlertPolicy, EligibilityRules
from lotline.sources.published import PublishedTable
from lotline.sources.schemas import OUTBOX
from lotline.sources.tables import read_table


def open_outbox(spark: SparkSession, input_dir: str, output_dir: str) -> PublishedTable:
    """Return the published outbox, initializing it from the one in `input_dir` if it does not exist."""
    outbox = Outputs(spark, output_dir).table(OUTBOX.name)
    outbox.create_if_missing(lambda: read_table(spark, input_dir, OUTBOX))
    return outbox


def queue_alerts(
    outbox: PublishedTable, checks: DataFrame, policy: AlertPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Append and return the messages for due checks, skipping any that are already in the outbox."""
    messages = new_messages(checks, outbox.read(), policy)
    outbox.append(messages)
    return messages


def check_backlog(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_at: Sequence[datetime],
    recipient: str,
    policy: AlertPolicy = DEFAULT_POLICY,
    rules: EligibilityRules = DEFAULT_RULES,
) -> DataFrame:
    """Count the permits still pending in the published table, and queue an alert for `recipient` if one is due.

    Returns `run_at, slot, backlog, due, queued` for each of the given check times. Only the first
    due check in a slot queues a message, and rerunning a check never queues a duplicate.
    """
    backlog_size = (
        MaterializedLookups(Outputs(spark, output_dir), input_dir, rules)
        .pending_permits(from_published=True)
        .count()
    )
    checks = gate_checks(backlog_checks(spark, recipient, run_at, backlog_size), policy)
    messages = queue_alerts(open_outbox(spark, input_dir, output_dir), checks, policy)
    is_first_due = "due AND run_at = min(run_at) OVER (PARTITION BY slot, due)"
    return checks.join(messages, ["recipient", "slot"], "left").selectExpr(
        "run_at",
        "slot",
        "backlog",
        "due",
        f"subject IS NOT NULL AND {is_first_due} AS queued",
    )
