"""Command-line interface. Arguments are validated before Spark starts."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession

from stakelens.days import check_day, check_zone
from stakelens.jobs import disclosure, holdings, intake, risk, scoring, upkeep
from stakelens.operators.walks import MAX_HOPS
from stakelens.plans import get_reports
from stakelens.session import build_session
from stakelens.sources.register import (
    COLUMNS,
    CatalogRegister,
    FolderRegister,
    Register,
)
from stakelens.sources.scratch import scratch_scope
from stakelens.sources.warehouse import Warehouse
from stakelens.streaming.holdings import CurrentEdges, CurrentStakes
from stakelens.streaming.ingest import SnapshotIngest
from stakelens.streaming.monitors import (
    ChangeBursts,
    DailyChangeCounts,
    OwnerNotices,
    ThresholdAlerts,
)

_STREAMING_JOBS = {
    "ingest": SnapshotIngest,
    "edges": CurrentEdges,
    "stakes": CurrentStakes,
    "counts": DailyChangeCounts,
    "alerts": ThresholdAlerts,
    "bursts": ChangeBursts,
    "notices": OwnerNotices,
}


def _validate_argument(check: Callable[[str], str], text: str) -> str:
    try:
        return check(text)
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from None


_parse_day_arg = partial(_validate_argument, check_day)
_parse_zone_arg = partial(_validate_argument, check_zone)


def _parse_positive_int(text: str) -> int:
    if not (text.isascii() and text.isdigit() and int(text) >= 1):
        raise ArgumentTypeError(f"{text!r} is not a whole number of at least 1")
    return int(text)


def _parse_table_override(text: str) -> tuple[str, str]:
    logical_name, _, physical_name = text.partition("=")
    if logical_name not in COLUMNS or not physical_name:
        raise ArgumentTypeError(
            f"expected TABLE=NAME with TABLE one of {', '.join(COLUMNS)}"
        )
    return logical_name, physical_name


# argparse options for each job or report parameter.
_PARAMETERS = {
    "dt": {
        "type": _parse_day_arg,
        "required": True,
        "help": "the business day, yyyyMMdd",
    },
    "first_day": {
        "type": _parse_day_arg,
        "required": True,
        "help": "the first day, yyyyMMdd",
    },
    "last_day": {
        "type": _parse_day_arg,
        "required": True,
        "help": "the last day, included",
    },
    "zone": {
        "type": _parse_zone_arg,
        "required": True,
        "help": "the days' time zone, e.g. Europe/Paris",
    },
    "degree": {
        "type": _parse_positive_int,
        "default": MAX_HOPS,
        "help": "levels (default %(default)s)",
    },
    "max_days": {"type": _parse_positive_int, "help": "stop after this many days"},
    "days": {"type": int, "required": True, "help": "days to shift by"},
    "cutoff": {
        "type": float,
        "required": True,
        "help": "the smallest contribution to keep",
    },
}

_JOBS = {
    "daily": holdings.run_daily,
    "publish": holdings.publish_day,
    "refresh": holdings.refresh_day,
    "verify": holdings.verify_day,
    "backfill": holdings.backfill,
    "validate": intake.validate,
    "snapshots": upkeep.store_snapshots,
    "roll-forward": upkeep.roll_forward,
    "restate": upkeep.restate,
    "history": upkeep.build_history,
    "owners": disclosure.publish_beneficial_owners,
    "charts": disclosure.export_charts,
    "close-period": risk.close_period,
    "stress-test": risk.run_stress_test,
    "ratios": scoring.publish_ratio_estimates,
    "shells": scoring.publish_shell_scores,
    "anomalies": scoring.publish_anomalies,
}


def _get_parameter_names(target: Callable) -> list[str]:
    return [
        name for name in inspect.signature(target).parameters if name in _PARAMETERS
    ]


def _add_command(
    subparsers, name: str, target: Callable, handler: Callable
) -> ArgumentParser:
    """Add a subcommand with help and options derived from ``target``'s docstring and signature."""
    summary = inspect.getdoc(target).partition("\n")[0]
    parser = subparsers.add_parser(name, help=summary, description=summary)
    parser.set_defaults(target=target, run=handler)
    for parameter in _get_parameter_names(target):
        parser.add_argument(
            f"--{parameter.replace('_', '-')}", **_PARAMETERS[parameter]
        )
    return parser


def _add_source_arguments(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source", help="folder with the register's Parquet tables"
    )
    source_group.add_argument(
        "--source-database", help="catalog database with the register's tables"
    )
    parser.add_argument(
        "--table",
        type=_parse_table_override,
        action="append",
        default=[],
        metavar="TABLE=NAME",
        help="with --source-database: the full name of a table that is called otherwise",
    )


def _add_warehouse_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--database", default="stakelens", help="catalog database to write to"
    )
    parser.add_argument(
        "--location", help="folder for the tables; needed without a metastore"
    )


def _add_path_arguments(parser: ArgumentParser, output_help: str) -> None:
    parser.add_argument(
        "--source", required=True, help="folder with the register's tables"
    )
    parser.add_argument("--output", required=True, help=output_help)


def build_parser() -> ArgumentParser:
    """Build the argument parser for all commands."""
    parser = ArgumentParser(
        prog="stakelens", description="Look-through ownership analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in _JOBS.items():
        job_parser = _add_command(subparsers, name, job, _run_job)
        _add_source_arguments(job_parser)
        _add_warehouse_arguments(job_parser)

    load_parser = _add_command(subparsers, "load", intake.load_exports, _run_load)
    load_parser.add_argument(
        "--exports", required=True, help="folder with the text exports"
    )
    load_parser.add_argument(
        "--only",
        type=_parse_day_arg,
        nargs="+",
        metavar="DAY",
        help="load just these days",
    )
    _add_warehouse_arguments(load_parser)

    stream_commands = subparsers.add_parser("stream", help="Run a streaming job.")
    stream_commands = stream_commands.add_subparsers(required=True, metavar="JOB")
    for name, job in _STREAMING_JOBS.items():
        stream_parser = _add_command(stream_commands, name, job, _run_stream)
        _add_path_arguments(
            stream_parser, "folder for the job's tables and saved progress"
        )
        stream_parser.add_argument(
            "--files-per-batch",
            type=_parse_positive_int,
            help="the most files in a batch",
        )
        stream_parser.add_argument(
            "--interval", help="keep polling, e.g. '1 minute'; else stop when done"
        )

    report_commands = subparsers.add_parser(
        "report", help="Write one report as Parquet."
    )
    report_commands = report_commands.add_subparsers(required=True, metavar="REPORT")
    for name, report in get_reports().items():
        _add_path_arguments(
            _add_command(report_commands, name, report, _run_report),
            "new folder for the result",
        )
    return parser


def _get_target_kwargs(args: Namespace) -> dict:
    return {name: getattr(args, name) for name in _get_parameter_names(args.target)}


def _create_register(spark: SparkSession, args: Namespace) -> Register:
    if args.source is not None:
        return FolderRegister(spark, args.source)
    return CatalogRegister(spark, args.source_database, dict(args.table))


def _run_job(spark: SparkSession, args: Namespace) -> None:
    warehouse = Warehouse(spark, args.database, args.location)
    args.target(_create_register(spark, args), warehouse, **_get_target_kwargs(args))


def _run_load(spark: SparkSession, args: Namespace) -> None:
    intake.load_exports(
        Warehouse(spark, args.database, args.location), args.exports, args.only
    )


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    job = args.target(
        FolderRegister(spark, args.source), args.output, **_get_target_kwargs(args)
    )
    job.run(args.files_per_batch, args.interval)


@scratch_scope()
def _run_report(spark: SparkSession, args: Namespace) -> None:
    args.target(spark, args.source, **_get_target_kwargs(args)).write.parquet(
        args.output
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Missing or invalid arguments print the usage and exit with status 2."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if "first_day" in args and args.last_day < args.first_day:
        parser.error("--last-day lies before --first-day")
    if getattr(args, "table", None) and args.source_database is None:
        parser.error("--table needs --source-database")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("stakelens").setLevel(logging.INFO)
    args.run(build_session(), args)
