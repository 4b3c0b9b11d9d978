"""The command line. A topic is a folder of Parquet files, or ``kafka://host:port/name``."""

import argparse
import datetime
import inspect
import json
import logging
from collections.abc import Sequence
from contextlib import suppress
from pathlib import Path

from pyspark.sql import SparkSession

from matchmill import catalog
from matchmill.monitoring import log
from matchmill.operators.aggregates import DEFAULT_WINDOW
from matchmill.operators.rules import DEFAULT_COUNTRIES, load_rules, build_default_rules
from matchmill.plans.daily import publish_daily_users
from matchmill.plans.quality import publish_events
from matchmill.session import build_session
from matchmill.sources.sinks import write_table
from matchmill.sources.tables import (
    CLEAN_TOPIC,
    COUNTRY_LOOKUP,
    DQ_RULES,
    INIT_LOG,
    MATCH_LOG,
    PURCHASE_LOG,
    RAW_TOPIC,
    TOPIC_SCHEMA,
)
from matchmill.sources.topics import open_topic, stream_folder
from matchmill.streaming import (
    archive,
    delivery,
    dimension,
    gate,
    journeys,
    minute,
    windows,
)
from matchmill.wire import WIRE_SCHEMAS, Schemas, from_json_schemas, with_constraint

# Streaming job: its class, and the kind of table that each of its sources is.
_STREAMING_JOBS = {
    "reject-rates": (gate.RejectRateMonitor, RAW_TOPIC),
    "deduplicate": (delivery.Deduplicator, RAW_TOPIC),
    "closed-minutes": (windows.ClosedMinutes, CLEAN_TOPIC),
    "estimated-minutes": (windows.EstimatedMinutes, CLEAN_TOPIC),
    "sliding-revenue": (windows.SlidingProductRevenue, CLEAN_TOPIC),
    "wait-for-init": (dimension.PatientEnricher, CLEAN_TOPIC),
    "sessions": (journeys.Sessionizer, CLEAN_TOPIC),
    "archive": (archive.Archiver, CLEAN_TOPIC),
    "product-revenue": (delivery.ProductRevenue, PURCHASE_LOG),
    "player-state": (delivery.PlayerState, MATCH_LOG),
    "conversions": (journeys.OpeningConversions, INIT_LOG, PURCHASE_LOG),
}


def _assignment(text: str) -> tuple[str, object]:
    """NAME=VALUE, where the value is JSON, a date, or else plain text."""
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    for convert in (json.loads, datetime.date.fromisoformat):
        with suppress(ValueError):
            return name, convert(value)
    return name, value


def _load_schemas(args: argparse.Namespace) -> Schemas:
    schemas = WIRE_SCHEMAS
    if args.schema:
        schemas = from_json_schemas(
            json.loads(Path(path).read_text(encoding="utf-8")) for path in args.schema
        )
    for name, value in args.constraint:
        event_type, *path, constraint = name.split(".")
        schemas = with_constraint(
            schemas, event_type, ".".join(path), **{constraint: value}
        )
    return schemas


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job over a data folder, and write or show its result."""
    job = catalog.discover_jobs()[args.job]
    _, _, *parameters = inspect.signature(job).parameters
    options = dict(args.set)
    if args.output and "output" in parameters:
        options["output"] = args.output
    if args.schema or args.constraint:
        options["schemas"] = _load_schemas(args)
    if unknown := sorted(options.keys() - parameters):
        raise SystemExit(
            f"{args.job} does not take {unknown}; its parameters are {parameters}"
        )
    result = job(spark, args.data, **options)
    if args.output:
        result = write_table(result, f"{args.output}/results/{args.job}")
    result.show(20, truncate=60)


def _gate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate and clean a raw topic into a clean topic and dead letters."""
    countries = DEFAULT_COUNTRIES
    if args.countries:
        countries = spark.read.schema(COUNTRY_LOOKUP.schema).parquet(args.countries)
    rules = build_default_rules(countries)
    if args.rules:
        rules = load_rules(
            spark.read.schema(DQ_RULES.schema).parquet(args.rules), countries
        )
    raw, clean, dead_letters = map(
        open_topic, (args.source, args.clean, args.dead_letters)
    )
    gate.QualityGate(
        raw.stream(spark),
        clean,
        dead_letters,
        args.checkpoint,
        rules,
        _load_schemas(args),
    ).run(args.every)


def _daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the daily distinct users of a whole clean topic."""
    publish_daily_users(open_topic(args.source).read(spark), args.output)


def _minute(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the user dimension, the enriched stores and the three minute reports of a clean topic."""
    clean = open_topic(args.source).stream(spark)
    options = {"window": args.window, "drop_redelivered": args.drop_redelivered}
    minute.MinuteAggregator(clean, args.output, args.checkpoint, **options).run(
        args.every
    )


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Send the originals of the waiting dead letters back to a raw topic."""
    gate.Replay(
        open_topic(args.source).stream(spark), open_topic(args.raw), args.checkpoint
    ).run(args.every)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Encode and validate the server logs, and publish the valid events to a raw topic."""
    publish_events(spark, args.data, args.output, args.strict, open_topic(args.raw))


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the other streaming jobs on live sources."""
    job_type, *tables = _STREAMING_JOBS[args.job]
    streams = (
        (
            open_topic(source).stream(spark)
            if table.schema == TOPIC_SCHEMA
            else stream_folder(spark, source, table.schema)
        )
        for source, table in zip(args.source, tables, strict=True)
    )
    job_type(*streams, args.output, args.checkpoint).run(args.every)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="matchmill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the jobs that 'run' knows.").set_defaults(
        action=None
    )

    def command(action, *required: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        sub.set_defaults(action=action)
        for option in required:
            sub.add_argument(option, required=True)
        if "--checkpoint" in required:
            sub.add_argument(
                "--every",
                help="keep running at this interval, such as '30 seconds'; else stop when done",
            )
        return sub

    run = command(_run, "--data")
    run.add_argument("job", choices=sorted(catalog.discover_jobs()), metavar="JOB")
    run.add_argument("--output", help="folder for the job's tables and checkpoints")
    run.add_argument(
        "--set",
        type=_assignment,
        action="append",
        default=[],
        help="job parameter: window='1 hour'",
    )

    gate_command = command(
        _gate, "--source", "--clean", "--dead-letters", "--checkpoint"
    )
    gate_command.add_argument(
        "--countries", help="Parquet table of country_id and country_name"
    )
    gate_command.add_argument(
        "--rules", help="Parquet rule table to use instead of the stock rules"
    )
    for sub in (run, gate_command):
        sub.add_argument(
            "--schema",
            action="append",
            help="JSON Schema file per event type, replacing the built-ins",
        )
        sub.add_argument(
            "--constraint",
            type=_assignment,
            action="append",
            default=[],
            help="such as match.game-tier.minimum=1",
        )

    command(_daily, "--source", "--output")
    minute_command = command(_minute, "--source", "--output", "--checkpoint")
    minute_command.add_argument("--window", default=DEFAULT_WINDOW)
    minute_command.add_argument(
        "--drop-redelivered", action="store_true", help="count each topic position once"
    )
    command(_replay, "--source", "--raw", "--checkpoint")
    command(_publish, "--data", "--raw", "--output").add_argument(
        "--strict", action="store_true"
    )
    follow = command(_follow, "--output", "--checkpoint")
    follow.add_argument("job", choices=_STREAMING_JOBS)
    follow.add_argument("--source", action="append", required=True)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.action is None:
        for name, job in sorted(catalog.discover_jobs().items()):
            print(f"{name:38}{catalog.summary(job)}")
        return
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)
    args.action(build_session(), args)
