"""Command-line interface. Run `python -m lotline --help` to list the commands."""

import argparse
import logging
import tomllib
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from lotline.plans import address_layer, backlog, geocode, loads, merges
from lotline.plans.copies import refresh_copy
from lotline.plans.database import (
    TIME_LIMIT,
    run_database_geocoding,
    run_scheduled_geocoding,
)
from lotline.plans.map_watch import relocate_in_database
from lotline.plans.outputs import Outputs
from lotline.plans.passes import ResumableRun
from lotline.plans.status_copies import refresh_open_projects
from lotline.queries.catalog import QUERIES
from lotline.rules import DEFAULT_POLICY, DEFAULT_RULES, AlertPolicy, EligibilityRules
from lotline.session import build_session
from lotline.sources.database import Database
from lotline.sources.dialects import Dialect
from lotline.sources.schemas import (
    ADDRESS_SITE,
    BASE_PERMIT,
    PARCEL_SHAPE,
    STATUS_TABLES,
)
from lotline.streaming.alerts import start_live_backlog
from lotline.streaming.feeds import Feed
from lotline.streaming.map_layers import start_address_points, start_parcel_edits
from lotline.streaming.permits import start_geocoding
from lotline.streaming.polling import start_polling
from lotline.streaming.status import StatusFeeds, start_pending_list

_OPTIONS = {
    "input": {
        "required": True,
        "help": "folder with one <table>.parquet per input table",
    },
    "output": {"required": True, "help": "folder for the published tables"},
    "run-at": {
        "type": datetime.fromisoformat,
        "help": "local time of the run, in ISO format (default: now)",
    },
    "cutoff-year": {
        "type": int,
        "default": DEFAULT_RULES.cutoff_year,
        "help": "only later permits count",
    },
    "from-published": {
        "action": argparse.BooleanOptionalAction,
        "help": "start from the permit table in the output folder (default: if there is one)",
    },
    "passes": {"type": int, "default": 3, "help": "how many passes to plan"},
    "databases": {
        "type": Path,
        "required": True,
        "help": "TOML file with [permits], [map] and [log]",
    },
    "recipient": {"required": True, "help": "mail address of the desk"},
    "subject": {"default": DEFAULT_POLICY.subject, "help": "subject of the mail"},
    "body": {"default": DEFAULT_POLICY.body, "help": "text of the mail"},
    "feed": {"required": True, "help": "folder in which the feed's files arrive"},
    "checkpoint": {"required": True, "help": "folder for the stream's progress"},
    "interval": {
        "help": "keep running and look for work this often, such as '5 minutes'"
    },
    "time-limit": {
        "type": int,
        "default": TIME_LIMIT,
        "help": "seconds for a map lookup or an update; 0 for no limit",
    },
    "delay": {
        "type": float,
        "default": 5,
        "help": "minutes that an edit may take to reach the feed",
    },
    "relocate": {
        "action": "store_true",
        "help": "also move the permits whose point on the map has changed",
    },
    "catch-up": {
        "action": "store_true",
        "help": "on the first call, check the permits against the whole map",
    },
    "buckets": {"type": int, "required": True, "help": "the least number of buckets"},
    "name": {
        "required": True,
        "choices": sorted(QUERIES),
        "metavar": "QUERY",
        "help": "one of %(choices)s",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(
        prog="lotline", description="Geocode building permits with Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in options.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lotline").setLevel(logging.INFO)
    args.handler(build_session(), args)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Geocode all pending permits and publish the permit table."""
    geocode.run_geocoding(
        spark, args.input, args.output, args.run_at, _rules(args), args.from_published
    )


def _run_in_batches(spark: SparkSession, args: argparse.Namespace) -> None:
    """Geocode all pending permits in separately published batches. Rerun with the same --run-at to resume."""
    ResumableRun(
        spark,
        args.input,
        args.output,
        args.run_at or datetime.now(),
        _rules(args),
        args.passes,
    ).finish()


def _run_in_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Geocode all pending permits and update them in the permit database."""
    databases = _load_databases(args, "permits", "map")
    run_database_geocoding(
        spark, *databases, args.output, args.run_at, _rules(args), args.time_limit
    )


def _run_scheduled(spark: SparkSession, args: argparse.Namespace) -> None:
    """Geocode pending permits in place and count the backlog. Email alerts and failures go to the log database."""
    databases = _load_databases(args, "permits", "map", "log")
    options = (_policy(args), _rules(args), args.time_limit)
    print(
        run_scheduled_geocoding(
            spark, *databases, args.output, args.recipient, args.run_at, *options
        )
    )


def _poll(spark: SparkSession, args: argparse.Namespace) -> None:
    """Poll the permit database and geocode permits as they become pending."""
    databases = _load_databases(args, "permits", "map")
    paths = (args.checkpoint, args.output)
    options = {
        "time_limit": args.time_limit,
        "rules": _rules(args),
        "relocate": args.relocate,
    }
    start_polling(
        spark, *databases, *paths, args.interval, **options
    ).awaitTermination()


def _relocate_in_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Detect map database changes since the last run and re-geocode the affected permits in place."""
    databases = _load_databases(args, "permits", "map")
    print(
        relocate_in_database(
            spark, *databases, args.output, args.run_at, args.time_limit, args.catch_up
        )
    )


def _refresh_replicas(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally refresh the replicas of the permit table and the map layers."""
    permit_db, map_db = _load_databases(args, "permits", "map")
    for database, table in (
        (permit_db, BASE_PERMIT),
        (map_db, ADDRESS_SITE),
        (map_db, PARCEL_SHAPE),
    ):
        result = refresh_copy(
            spark, database, table, table.unique, f"{args.output}/copies/{table.name}"
        )
        print(
            f"{table.name}: fetched {result.n_fetched} rows and {result.n_summaries} summaries"
        )


def _refresh_status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally refresh the open projects from the permit database."""
    result = refresh_open_projects(
        spark, *_load_databases(args, "permits"), args.output, _rules(args)
    )
    print(
        f"open_projects: fetched {result.n_fetched} rows and {result.n_summaries} summaries"
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Geocode permits as their changes arrive in the edit feed."""
    start_geocoding(
        spark, _create_feed(args), args.input, args.output, args.run_at, _rules(args)
    ).awaitTermination()


def _stream_status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Geocode projects as they open or reopen. Feed subdirectories: master_permit, assoc_permit and inspection."""
    feed_dirs = (f"{args.feed}/{table.name}" for table in STATUS_TABLES)
    feeds = StatusFeeds(*feed_dirs, args.checkpoint, interval=args.interval)
    start_pending_list(
        spark, feeds, args.input, args.output, rules=_rules(args)
    ).awaitTermination()


def _stream_sites(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the address layer and its points as sites are added, moved, renumbered or deleted."""
    start_address_points(
        spark, _create_feed(args), args.input, args.output, args.relocate
    ).awaitTermination()


def _stream_parcels(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the parcel layer and its centroids as shapes are modified or deleted."""
    start_parcel_edits(
        spark, _create_feed(args), args.input, args.output, args.relocate
    ).awaitTermination()


def _stream_backlog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the backlog from the edit feed and queue email alerts when due, based on wall-clock time."""

    def clock() -> datetime:
        return datetime.now() - timedelta(minutes=args.delay)

    options = _policy(args), _rules(args), clock
    start_live_backlog(
        spark, _create_feed(args), args.input, args.output, args.recipient, *options
    ).awaitTermination()


def _bucket_permits(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a bucketed permit table to avoid shuffling it in later runs."""
    geocode.publish_in_buckets(spark, args.input, args.output, args.buckets)


def _dry_run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the change set for a run without applying it."""
    geocode.stage_change_set(
        spark, args.input, args.output, _rules(args), args.from_published
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Re-geocode every permit, whether open or not."""
    geocode.run_backfill(
        spark, args.input, args.output, args.run_at, args.from_published
    )


def _publish_unresolved(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the permits that cannot be geocoded, with the reason for each."""
    geocode.publish_unresolved_report(
        spark, args.input, args.output, _rules(args), args.from_published
    )


def _alert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the backlog in the published permit table and queue an email alert if one is due."""
    times = [args.run_at or datetime.now()]
    backlog.check_backlog(
        spark,
        args.input,
        args.output,
        times,
        args.recipient,
        _policy(args),
        _rules(args),
    ).show()


def _merge_edits(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the clerks' edits into the permit table."""
    merges.merge_permit_feed(spark, args.input, args.output, args.from_published)


def _apply_map_edits(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge map edits into the address layer and re-geocode the affected permits."""
    address_layer.relocate_after_map_edits(
        spark, args.input, args.output, args.run_at, args.from_published
    )


def _validate_addresses(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish valid address points and quarantine those with missing, swapped or out-of-bounds coordinates."""
    address_layer.validate_address_layer(spark, args.input, args.output)


def _snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a validated snapshot of the source tables and print its path."""
    loads.load_snapshot(spark, args.input, args.output)
    print(*Outputs(spark, args.output).publication("snapshot").folders())


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the result of a predefined query under its name and print its path."""
    table = Outputs(spark, args.output).table(f"queries/{args.name}")
    table.replace(QUERIES[args.name](spark, args.input))
    print(*table.folders())


def _load_databases(args: argparse.Namespace, *names: str) -> list[Database]:
    config = tomllib.loads(args.databases.read_text(encoding="utf-8"))
    for db_config in config.values():
        if "dialect" in db_config:
            db_config["dialect"] = Dialect(**db_config["dialect"])
    return [Database(**config[name]) for name in names]


def _create_feed(args: argparse.Namespace) -> Feed:
    return Feed(args.feed, args.checkpoint, interval=args.interval)


def _policy(args: argparse.Namespace) -> AlertPolicy:
    return AlertPolicy(subject=args.subject, body=args.body)


def _rules(args: argparse.Namespace) -> EligibilityRules:
    return EligibilityRules(cutoff_year=args.cutoff_year)


_FEED_OPTIONS = "input output feed checkpoint interval"
_COMMANDS: dict[str, tuple[Callable[[SparkSession, argparse.Namespace], None], str]] = {
    "run": (_run, "input output run-at cutoff-year from-published"),
    "run-in-passes": (_run_in_batches, "input output run-at cutoff-year passes"),
    "run-in-database": (
        _run_in_database,
        "databases output run-at cutoff-year time-limit",
    ),
    "run-scheduled": (
        _run_scheduled,
        "databases output run-at cutoff-year time-limit recipient subject body",
    ),
    "poll": (
        _poll,
        "databases output checkpoint interval cutoff-year time-limit relocate",
    ),
    "relocate-in-database": (
        _relocate_in_database,
        "databases output run-at time-limit catch-up",
    ),
    "refresh-copies": (_refresh_replicas, "databases output"),
    "refresh-status": (_refresh_status, "databases output cutoff-year"),
    "stream": (_stream, f"{_FEED_OPTIONS} run-at cutoff-year"),
    "follow-status": (_stream_status, f"{_FEED_OPTIONS} cutoff-year"),
    "follow-sites": (_stream_sites, f"{_FEED_OPTIONS} relocate"),
    "follow-parcels": (_stream_parcels, f"{_FEED_OPTIONS} relocate"),
    "follow-backlog": (
        _stream_backlog,
        f"{_FEED_OPTIONS} cutoff-year delay recipient subject body",
    ),
    "bucket-permits": (_bucket_permits, "input output buckets"),
    "dry-run": (_dry_run, "input output cutoff-year from-published"),
    "backfill": (_backfill, "input output run-at from-published"),
    "unresolved": (_publish_unresolved, "input output cutoff-year from-published"),
    "alert": (_alert, "input output run-at cutoff-year recipient subject body"),
    "merge-edits": (_merge_edits, "input output from-published"),
    "apply-map-edits": (_apply_map_edits, "input output run-at from-published"),
    "validate-addresses": (_validate_addresses, "input output"),
    "snapshot": (_snapshot, "input output"),
    "query": (_query, "name input output"),
}
