"""Jobs that read and migrate an archive with schema drift between files.

These jobs take a file listing as described in `motevault.sources.listing`. Unreadable files are
never skipped silently: the jobs log a warning or, in ``strict`` mode, raise an error.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motevault.jobs.reporting import collect_examples
from motevault.operators import drift
from motevault.operators.explorer import (
    select_explorer_days,
    project_display_time,
    sort_readings,
)
from motevault.schema import MEASURES, STATION_DAY
from motevault.scratch import materialize, materialize_with_count, release_tables
from motevault.sources.archive import write_archive
from motevault.sources.listing import with_content
from motevault.sources.tables import append_new

logger = logging.getLogger(__name__)


class UnreadableFileError(Exception):
    """Raised when a job in strict mode encounters an unreadable file."""


@dataclass(frozen=True)
class MigrationReport:
    """The unreadable files, and the source columns that are not in the archive schema."""

    unreadable_files: DataFrame
    left_out_columns: DataFrame


def materialize_and_report(findings: DataFrame, *, strict: bool = False) -> DataFrame:
    """Materialize `drift.inspect_files` or `drift.decode_files` output; report unreadable files."""
    materialized, unreadable_count = materialize_with_count(
        findings, where=F.col("problem").isNotNull()
    )
    if unreadable_count:
        example_keys = collect_examples(
            drift.unreadable_files(materialized), "object_key"
        )
        message = (
            f"{unreadable_count} file(s) are unreadable, among them {example_keys}"
        )
        if strict:
            raise UnreadableFileError(message)
        logger.warning(message)
    return materialized


def scan_normalized(
    files: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
    station: str | None = None,
    *,
    null_as: str = "string",
    source_names: Sequence[str] = MEASURES,
    strict: bool = False,
) -> DataFrame:
    """Read files with schema drift as one table, from ``start`` (inclusive) to ``end`` (exclusive).

    A measure that is untyped in every file cannot be assumed numeric, so it is returned as an
    all-null column of type ``null_as``. Type inference uses all files, but only the footers are
    read for files outside the requested ``station``.
    """
    decoded = drift.decode_files(files, start, end, station, source_names)
    decoded = materialize_and_report(decoded, strict=strict)
    untyped = drift.find_untyped_measures(
        drift.extract_file_findings(decoded), source_names
    )
    if untyped:
        logger.warning(
            "No file gives a type to %s; reading as %s", ", ".join(untyped), null_as
        )
    null_columns = {name: F.lit(None).cast(null_as) for name in untyped}
    return drift.extract_readings(decoded).withColumns(null_columns)


def explore_files(
    files: DataFrame,
    station: str | None = None,
    start: date | None = None,
    end: date | None = None,
    *,
    source_names: Sequence[str] = MEASURES,
    strict: bool = False,
) -> DataFrame:
    """Return the explorer view of files with schema drift, reading only the selected days."""
    dated_files = drift.ensure_partition_columns(files).filter("date IS NOT NULL")
    days = select_explorer_days(dated_files.select(*STATION_DAY), station, start, end)
    return show_files(
        dated_files.join(days, STATION_DAY, "left_semi"), source_names, strict=strict
    )


def show_files(
    files: DataFrame, source_names: Sequence[str] = MEASURES, *, strict: bool = False
) -> DataFrame:
    """Return all readings in ``files``, in display order and with display times."""
    decoded = materialize_and_report(
        drift.decode_files(files, source_names=source_names), strict=strict
    )
    return project_display_time(sort_readings(drift.extract_readings(decoded)))


def migrate_archive(
    files: DataFrame,
    root: str,
    quarantine_path: str,
    source_names: Sequence[str] = MEASURES,
) -> MigrationReport:
    """Rewrite readable files into the archive at ``root``; a rerun overwrites the same partitions.

    Unreadable files are written to ``quarantine_path`` with their key, content and ``problem``.
    """
    decoded = materialize_and_report(
        drift.decode_files(files, source_names=source_names)
    )
    findings = materialize(drift.extract_file_findings(decoded))
    unreadable = materialize(drift.unreadable_files(findings))
    rejected = with_content(files.join(unreadable, "object_key"))
    append_new(
        rejected.select("object_key", "content", "problem"),
        quarantine_path,
        ["object_key"],
    )
    write_archive(drift.extract_readings(decoded), root)
    release_tables(decoded)

    dropped_columns = drift.find_unexpected_columns(findings, source_names)
    if example_names := collect_examples(dropped_columns, "column_name"):
        logger.warning("Columns left out of the archive include %s", example_names)
    return MigrationReport(unreadable, dropped_columns)
