"""Archive, explore and analyse the readings of an air-sensor network."""

import argparse
import inspect
import logging
import os
from collections.abc import Sequence
from datetime import UTC, date, datetime
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from motevault.jobs import migration
from motevault.jobs.backfill import Backfill, RegistryError, load_registry
from motevault.jobs.fetch import HistoryError
from motevault.jobs.nightly import Publication, run_nightly
from motevault.operators.explorer import (
    select_explorer_days,
    project_display_time,
    sort_readings,
)
from motevault.operators.inventory import build_inventory
from motevault.operators.manifest import extract_manifest_inventory
from motevault.plans.catalog import PLANS, summary
from motevault.schema import (
    ARCHIVE_OBJECTS,
    DOTTED_MEASURES,
    HISTORY_RESPONSES,
    MEASURES,
    STATION_META,
)
from motevault.scratch import materialize
from motevault.session import build_session
from motevault.sources.archive import (
    archive_files,
    list_partitions,
    scan_days,
    station_folder,
)
from motevault.sources.daily_files import daily_files
from motevault.sources.exports import (
    read_metadata_or_empty,
    read_registry_export,
    read_station_export,
)
from motevault.sources.history import (
    HttpTransport,
    LiveHistory,
    RateLimit,
    RecordedHistory,
)
from motevault.sources.manifest import ManifestError, read_manifest
from motevault.sources.tables import empty_table

logger = logging.getLogger(__name__)


class UsageError(Exception):
    """Raised when arguments parse successfully but are invalid for the command."""


_EXPECTED_ERRORS = (
    FileExistsError,
    HistoryError,
    ManifestError,
    RegistryError,
    UsageError,
    migration.UnreadableFileError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("motevault").setLevel(logging.INFO)
    if options.command == "plans":
        for name in PLANS:
            print(f"{name}: {summary(name)}")
        return 0
    try:
        options.run(build_session(f"motevault {options.command}"), options)
    except _EXPECTED_ERRORS as error:
        logger.error("%s", error)
        return 1
    return 0


def _run_backfill_command(spark: SparkSession, options: argparse.Namespace) -> None:
    _build_backfill(spark, options).run(options.run_date)


def _run_nightly_command(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.stations:
        metadata = read_metadata_or_empty(
            spark, lambda: read_station_export(spark, options.stations)
        )
    else:
        metadata = empty_table(spark, STATION_META)
    publication = Publication(
        options.manifest,
        options.bucket_base or options.daily_files or options.archive,
        options.daily_files,
        list_empty_days=not options.omit_empty_days,
    )
    run_nightly(
        _build_backfill(spark, options), options.run_date, metadata, publication
    )


def _run_explore_command(spark: SparkSession, options: argparse.Namespace) -> None:
    root = options.archive
    filters = (options.station, options.start, options.end)
    if options.manifest:
        inventory = extract_manifest_inventory(
            read_manifest(spark, options.manifest).stations
        )
    else:
        inventory = list_partitions(spark, station_folder(root, options.station))
    days = select_explorer_days(inventory, *filters)

    if options.drifted or options.source_names != MEASURES:
        files = (
            daily_files(days, root)
            if options.manifest
            else archive_files(spark, root, days)
        )
        display_df = migration.show_files(
            files, options.source_names, strict=options.strict
        )
    else:
        readings = scan_days(materialize(list_partitions(spark, root, days)), root)
        display_df = project_display_time(sort_readings(readings))
    _save_or_show(display_df, options)


def _run_read_command(spark: SparkSession, options: argparse.Namespace) -> None:
    scan_args = (
        archive_files(spark, options.archive),
        options.start,
        options.end,
        options.station,
    )
    readings = migration.scan_normalized(
        *scan_args, source_names=options.source_names, strict=options.strict
    )
    _save_or_show(readings, options)


def _run_migrate_command(spark: SparkSession, options: argparse.Namespace) -> None:
    files = archive_files(spark, options.archive)
    migration.migrate_archive(
        files, options.target, options.quarantine, options.source_names
    )


def _run_plan_command(spark: SparkSession, options: argparse.Namespace) -> None:
    plan = PLANS[options.name]
    parameters = dict(list(inspect.signature(plan).parameters.items())[2:])
    plan_kwargs = {}
    for name, text in options.set:
        if name not in parameters:
            raise UsageError(
                f"{options.name} has no parameter {name}; it has {list(parameters)}"
            )
        annotation = parameters[name].annotation
        param_type = next(iter(get_args(annotation)), annotation)
        convert = {
            date: date.fromisoformat,
            datetime: _parse_timestamp,
            bool: _parse_bool,
        }.get(param_type, param_type)
        try:
            plan_kwargs[name] = convert(text)
        except ValueError as error:
            raise UsageError(f"Cannot use {text!r} as {name}: {error}") from error
    _save_or_show(plan(spark, options.tables, **plan_kwargs), options)


def _build_backfill(spark: SparkSession, options: argparse.Namespace) -> Backfill:
    if options.recorded:
        service = RecordedHistory(
            spark.read.schema(HISTORY_RESPONSES).parquet(options.recorded)
        )
    else:
        missing_env_vars = [
            env_var for _, env_var in options.header if not os.environ.get(env_var)
        ]
        if missing_env_vars:
            raise UsageError(
                f"The environment variable(s) {missing_env_vars} are not set"
            )
        headers = {name: os.environ[env_var] for name, env_var in options.header}
        rate_limit = RateLimit(options.rate, options.workers)
        service = LiveHistory(HttpTransport(options.history_url, headers), rate_limit)

    listed_days = None
    if options.listing:
        listed_days = build_inventory(
            spark.read.schema(ARCHIVE_OBJECTS).parquet(options.listing)
        )
    pages = read_registry_export(spark, options.registry)
    return Backfill(
        registry=load_registry(pages, strict=options.strict),
        service=service,
        root=options.archive,
        work_folder=options.work,
        listed_days=listed_days,
        strict=options.strict,
        source_names=options.source_names,
    )


def _save_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        df.write.parquet(options.save)
    else:
        df.show(truncate=False)


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_bool(text: str) -> bool:
    if text not in ("true", "false"):
        raise ValueError("expected true or false")
    return text == "true"


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _build_archive_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--archive", required=True, help="folder that holds station=/date="
    )
    parser.add_argument(
        "--dotted-names",
        dest="source_names",
        action="store_const",
        const=DOTTED_MEASURES,
        default=MEASURES,
        help="the service or the drifted files spell measures like pm2.5_atm_a",
    )
    return parser


def _build_result_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--save", help="write the result here as Parquet instead of showing it"
    )
    return parser


def _build_backfill_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False, parents=[_build_archive_parser()])
    parser.add_argument(
        "--registry", required=True, help="registry pages as JSON files"
    )
    parser.add_argument(
        "--work", required=True, help="folder for raw and quarantined responses"
    )
    parser.add_argument("--listing", help="Parquet listing of further archived objects")
    parser.add_argument(
        "--run-date", type=date.fromisoformat, default=datetime.now(UTC).date()
    )
    parser.add_argument(
        "--strict", action="store_true", help="stop at the first failure"
    )
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--history-url", help="address of the service, with {sensor} for the id"
    )
    source_group.add_argument(
        "--recorded", help="Parquet table of responses to use as the service"
    )
    parser.add_argument(
        "--rate", type=float, default=1.0, help="requests per second in total"
    )
    parser.add_argument(
        "--workers", type=int, default=1, help="tasks that share that rate"
    )
    parser.add_argument(
        "--header",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VARIABLE",
        help="send a header whose value is in an environment variable",
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="motevault", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name, handler, help_text, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command(
        "backfill",
        _run_backfill_command,
        "archive every missing station-day",
        _build_backfill_parser(),
    )

    nightly = add_command(
        "nightly",
        _run_nightly_command,
        "backfill and publish",
        _build_backfill_parser(),
    )
    nightly.add_argument("--manifest", required=True, help="JSON file to publish")
    nightly.add_argument("--stations", help="the station service's list as a JSON file")
    nightly.add_argument(
        "--bucket-base", help="address under which readers reach the archive"
    )
    nightly.add_argument(
        "--daily-files", help="folder for copies named <id>_<day>.parquet"
    )
    nightly.add_argument(
        "--omit-empty-days", action="store_true", help="list only days with files"
    )

    read_parents = (_build_archive_parser(), _build_result_parser())
    explore = add_command(
        "explore",
        _run_explore_command,
        "show archived days in time order",
        *read_parents,
    )
    explore.add_argument("--manifest", help="take the archived days from this manifest")
    explore.add_argument("--station")
    explore.add_argument(
        "--start", type=date.fromisoformat, help="default: the seventh latest day"
    )
    explore.add_argument(
        "--end", type=date.fromisoformat, help="default: the latest day"
    )
    explore.add_argument(
        "--drifted", action="store_true", help="daily files of any schema"
    )

    read = add_command(
        "read", _run_read_command, "read a time range from drifted files", *read_parents
    )
    read.add_argument("--station")
    read.add_argument("--start", type=_parse_timestamp, help="included")
    read.add_argument("--end", type=_parse_timestamp, help="not included")

    for command_parser in (explore, read):
        command_parser.add_argument(
            "--strict", action="store_true", help="fail on an unreadable file"
        )

    migrate = add_command(
        "migrate",
        _run_migrate_command,
        "rewrite drifted files",
        _build_archive_parser(),
    )
    migrate.add_argument(
        "--target", required=True, help="folder of the rewritten archive"
    )
    migrate.add_argument(
        "--quarantine", required=True, help="table for unreadable files"
    )

    add_command("plans", None, "list the ready-made plans")
    plan = add_command(
        "plan", _run_plan_command, "run a ready-made plan", _build_result_parser()
    )
    plan.add_argument("name", choices=PLANS, metavar="NAME")
    plan.add_argument("--tables", required=True, help="folder of the input tables")
    plan.add_argument(
        "--set",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    return parser
