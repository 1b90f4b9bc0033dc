"""The commands' names and options."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from clickstar.catalog import get_all_queries
from clickstar.cli import commands
from clickstar.functions.times import utc_now
from clickstar.monitoring.flow import FLOW_THRESHOLDS, FRESHNESS_THRESHOLDS, FlowLimits
from clickstar.plans.compaction import TARGET_BYTES
from clickstar.plans.raw_landing import TRANSFER_GROUP
from clickstar.plans.retention import RETENTION_DAYS
from clickstar.schemas import FACT, RAW
from clickstar.sources.topic import DEFAULT_BATCH_SIZE, KafkaTopic
from clickstar.streaming.job import TRIGGER_SECONDS


def build_parser() -> ArgumentParser:
    """A parser whose result holds the chosen command's function as `run`."""
    parser = ArgumentParser(
        "clickstar", description="Run a job of the clickstream warehouse."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(
        run: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        sub = subparsers.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run)
        for add_options in option_groups:
            add_options(sub)
        return sub

    origin = command(commands.bootstrap, _warehouse).add_mutually_exclusive_group()
    origin.add_argument(
        "--from-snapshot", metavar="FOLDER", help="take over exported tables"
    )
    origin.add_argument(
        "--from-jdbc", metavar="URL", help="take over a database's tables"
    )

    command(commands.load, _warehouse, _source, _loading)

    sub = command(commands.stream, _warehouse, _source, _loading, _trigger, _progress)
    sub.add_argument(
        "--environment", default="local", help="each has its own checkpoint"
    )

    sub = command(commands.land, _warehouse, _raw_table, _source)
    sub.add_argument("--cap", type=int, help="land at most this many messages")
    sub.add_argument(
        "--group", default=TRANSFER_GROUP, help="whose positions to resume and save"
    )

    command(commands.land_stream, _warehouse, _raw_table, _source, _trigger, _progress)

    command(commands.live, _live_job, _source, _trigger)
    command(commands.live_table, _live_job, _output)

    sub = command(commands.quality, _warehouse, _as_of, _fail)
    sub.add_argument(
        "--checks", metavar="FILE", help="a JSON list of checks to run instead"
    )

    command(commands.constraints, _warehouse, _fail)

    sub = command(commands.flow, _warehouse, _as_of, _fail)
    _add_limit_args(sub, FLOW_THRESHOLDS)
    sub.add_argument(
        "--max-bad-records", type=int, default=FLOW_THRESHOLDS.max_bad_records
    )

    sub = command(commands.freshness, _warehouse, _as_of, _fail)
    _add_limit_args(sub, FRESHNESS_THRESHOLDS)
    stamped = [name for name, spec in commands.TABLES.items() if spec.stamp]
    sub.add_argument(
        "--tables", nargs="*", choices=stamped, default=[FACT.name, RAW.name]
    )
    sub.add_argument(
        "--also",
        nargs=2,
        action="append",
        default=[],
        metavar=("FOLDER", "STAMP"),
        help="any other Parquet table and its time column",
    )

    sub = command(commands.archive, _warehouse, _raw_table, _as_of)
    sub.add_argument("--retention-days", type=int, default=RETENTION_DAYS)

    sub = command(commands.compact, _warehouse)
    sub.add_argument(
        "--tables", nargs="+", choices=commands.TABLES, default=list(commands.TABLES)
    )
    sub.add_argument(
        "--target-mb", type=int, default=TARGET_BYTES // 2**20, help="size of a file"
    )

    command(commands.export, _warehouse).add_argument(
        "--to", required=True, metavar="FOLDER"
    )

    for run in (
        commands.backfill,
        commands.replay_letters,
        commands.repair,
        commands.summarize,
    ):
        command(run, _warehouse)

    command(commands.retired).add_argument(
        "folder", help="of a warehouse, live job or checkpoints"
    )

    sub = command(commands.query, _output)
    sub.add_argument(
        "name", choices=get_all_queries(), metavar="NAME", help="one of %(choices)s"
    )
    sub.add_argument(
        "--tables", required=True, metavar="FOLDER", help="a snapshot or warehouse"
    )
    sub.add_argument(
        "--time",
        type=_named_time,
        action="append",
        default=[],
        metavar="NAME=TIME",
        help="set one of the query's times, such as start, end, as_of or cutoff",
    )

    command(commands.sql, _warehouse, _output).add_argument("statement")
    return parser


def _warehouse(parser: ArgumentParser) -> None:
    parser.add_argument("--warehouse", required=True, metavar="FOLDER")


def _live_job(parser: ArgumentParser) -> None:
    parser.add_argument("job", choices=commands.LIVE_JOBS)
    parser.add_argument(
        "--folder", required=True, help="holds the job's tables and checkpoint"
    )


def _output(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", metavar="FOLDER", help="a new folder for the result's Parquet"
    )


def _raw_table(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--table", default=RAW.name, help="the raw table (default: %(default)s)"
    )
    parser.add_argument(
        "--archive-table", help="its archive (default: its name plus _archive)"
    )


def _as_of(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--as-of", type=_utc_time, default=utc_now(), help="UTC (default: now)"
    )


def _fail(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--fail", action="store_true", help="exit with 1 if a row did not pass"
    )


def _add_limit_args(parser: ArgumentParser, defaults: FlowLimits) -> None:
    minutes = defaults.window / timedelta(minutes=1)
    parser.add_argument("--window-minutes", type=float, default=minutes)
    parser.add_argument("--min-recent-rows", type=int, default=defaults.min_recent_rows)
    parser.add_argument(
        "--max-lag-minutes", type=float, default=defaults.max_lag_minutes
    )


def _source(parser: ArgumentParser) -> None:
    where = parser.add_mutually_exclusive_group(required=True)
    where.add_argument("--kafka", metavar="SERVERS", help="read a Kafka topic")
    where.add_argument(
        "--messages", metavar="FOLDER", help="read messages from Parquet files"
    )
    parser.add_argument(
        "--batch-size", type=int, default=DEFAULT_BATCH_SIZE, help="in messages"
    )
    kafka = parser.add_argument_group(
        "Kafka",
        f"The login comes from {commands.KAFKA_USER} and {commands.KAFKA_PASSWORD}.",
    )
    kafka.add_argument("--topic", default=KafkaTopic.topic)
    kafka.add_argument("--security-protocol", default=KafkaTopic.security_protocol)
    kafka.add_argument("--sasl-mechanism", default=KafkaTopic.sasl_mechanism)
    kafka.add_argument(
        "--partitions", type=int, help="lets a transfer seek to its positions"
    )
    kafka.add_argument(
        "--accept-data-loss", action="store_true", help="skip expired offsets"
    )


def _loading(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--lenient", action="store_true", help="load events with mistyped fields"
    )
    parser.add_argument("--agents", choices=commands.AGENT_LABELS, default="common")


def _trigger(parser: ArgumentParser) -> None:
    when = parser.add_mutually_exclusive_group()
    when.add_argument("--trigger-seconds", type=int, default=TRIGGER_SECONDS)
    when.add_argument(
        "--catch-up", action="store_true", help="stop when nothing is left to read"
    )


def _progress(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoints",
        required=True,
        metavar="FOLDER",
        help="where the stream keeps its position",
    )


def _utc_time(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return (
        moment.astimezone(timezone.utc).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )


def _named_time(text: str) -> tuple[str, datetime]:
    name, _, moment = text.partition("=")
    return name, _utc_time(moment)
