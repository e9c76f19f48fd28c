"""Jobs that write validated or derived tables without modifying the raw data.

Publish jobs fail if the target table exists, unless a Spark save mode is given. Refresh jobs update
date-partitioned tables. One day's samples may be spread across many station and date partitions,
so each day affected by new rows is recomputed from the full raw archive.
"""

import logging
from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from motevault.functions.clock import utc_midnight, utc_day
from motevault.functions.measures import Range
from motevault.operators import cleaning
from motevault.operators.averages import aggregate_hourly_means
from motevault.operators.explorer import format_table
from motevault.operators.responses import IS_SOUND, describe_responses, parse_responses
from motevault.schema import MEASURES, STATION_DAY
from motevault.scratch import materialize, materialize_with_count
from motevault.sources.archive import list_partition_times, scan_archive, scan_days
from motevault.sources.daily_files import write_daily_files
from motevault.sources.storage import Location
from motevault.sources.tables import append_new, write_daily_table

logger = logging.getLogger(__name__)


class ReconciliationError(Exception):
    """Raised when a job's output row counts do not add up to its input row count."""


def quarantine_responses(responses: DataFrame, quarantine_path: str) -> DataFrame:
    """Validate all responses, quarantine the invalid ones in full and return the findings."""
    findings, rejected_count = materialize_with_count(
        describe_responses(parse_responses(responses)), where=~F.expr(IS_SOUND)
    )
    rejections = findings.filter(f"NOT {IS_SOUND}").select("response_id", "verdict")
    append_new(
        responses.join(rejections, "response_id"), quarantine_path, ["response_id"]
    )
    logger.info("%d unsound response(s) are in %s", rejected_count, quarantine_path)
    return findings


def publish_deduplicated(
    readings: DataFrame, clean_path: str, quarantine_path: str
) -> DataFrame:
    """Write deduplicated samples partitioned by event date and return the stored table.

    Rows with a null timestamp have no event date and are written to ``quarantine_path``.
    """
    _require_no_existing_tables(readings.sparkSession, clean_path, quarantine_path)
    return _write_deduplicated(readings, clean_path, quarantine_path)


def refresh_deduplicated(
    changed_rows: DataFrame, root: str, clean_path: str, quarantine_path: str
) -> DataFrame:
    """Recompute the deduplicated partitions affected by ``changed_rows`` in the raw archive."""
    return _write_deduplicated(
        _read_affected_days(changed_rows, root), clean_path, quarantine_path
    )


def publish_validated(
    readings: DataFrame,
    limits: Mapping[str, Range],
    clean_path: str,
    quarantine_path: str,
    mode: str = "errorifexists",
) -> DataFrame:
    """Write the readings with out-of-range values removed and return the stored violations."""
    spark = readings.sparkSession
    input_obs = Observation()
    valid_obs = Observation()
    rejected_obs = Observation()
    row_count = F.expr("count(*) AS rows")
    valid_readings = cleaning.blank_implausible(
        readings.observe(input_obs, row_count), limits
    )
    valid_readings.observe(valid_obs, row_count).write.parquet(clean_path, mode)
    violations = cleaning.find_violations(readings, limits)
    rejected_row_count = F.expr("count_if(variable_name IS NULL) AS rows")
    violations.observe(rejected_obs, rejected_row_count).write.parquet(
        quarantine_path, mode
    )

    input_count = input_obs.get["rows"]
    output_count = valid_obs.get["rows"] + rejected_obs.get["rows"]
    if input_count != output_count:
        raise ReconciliationError(
            f"Read {input_count} readings, but kept or rejected {output_count}"
        )
    return spark.read.schema(violations.schema).parquet(quarantine_path)


def publish_hourly_means(
    readings: DataFrame, limits: Mapping[str, Range], path: str
) -> DataFrame:
    """Write the hourly means partitioned by UTC day and return the stored table."""
    _require_no_existing_tables(readings.sparkSession, path)
    return _write_hourly_means(readings, limits, path)


def refresh_hourly_means(
    changed_rows: DataFrame, root: str, limits: Mapping[str, Range], path: str
) -> DataFrame:
    """Recompute the hourly means for the days affected by ``changed_rows`` in the raw archive."""
    return _write_hourly_means(_read_affected_days(changed_rows, root), limits, path)


def mirror_daily_files(
    spark: SparkSession,
    root: str,
    mirror_root: str,
    measure_names: Sequence[str] = MEASURES,
) -> DataFrame:
    """Copy new or updated partitions to named daily files and return those files."""
    mirror_times = list_partition_times(spark, mirror_root).withColumnRenamed(
        "last_modified", "copied"
    )
    pending_days = (
        list_partition_times(spark, root)
        .join(mirror_times, STATION_DAY, "left")
        .filter("copied IS NULL OR copied < last_modified")
    )
    return write_daily_files(
        scan_days(materialize(pending_days), root), mirror_root, measure_names
    )


def export_table(
    readings: DataFrame, path: str, mode: str = "errorifexists"
) -> DataFrame:
    """Write the readings as CSV in the explorer's display format and return the formatted rows."""
    formatted = format_table(readings)
    formatted.write.csv(
        path,
        mode,
        header=True,
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return formatted


def _require_no_existing_tables(spark: SparkSession, *paths: str) -> None:
    for path in paths:
        if Location(spark, path).glob("*=*"):
            raise FileExistsError(
                f"{path} holds a table already; refresh it, or publish elsewhere"
            )


def _read_affected_days(changed_rows: DataFrame, root: str) -> DataFrame:
    """Read all archived rows for the event dates in ``changed_rows``.

    Rows with a null timestamp fall back to their partition date.
    """
    day = F.coalesce(utc_day("time_stamp"), "date")
    days = sorted(changed_rows.select(F.collect_set(day)).first()[0])
    archive = scan_archive(changed_rows.sparkSession, root).filter(day.isin(days))
    if not days:
        return archive
    # A simple range predicate is pushed down, so Parquet statistics can skip other days' files.
    timestamp = F.col("time_stamp")
    in_range = timestamp.between(
        utc_midnight(days[0]), utc_midnight(days[-1]) + timedelta(days=1)
    )
    return archive.filter(timestamp.isNull() | in_range)


def _write_deduplicated(
    readings: DataFrame, clean_path: str, quarantine_path: str
) -> DataFrame:
    write_daily_table(
        readings.filter("time_stamp IS NULL"), quarantine_path, "date", ["station"]
    )
    return write_daily_table(
        cleaning.dedupe_and_refile(readings),
        clean_path,
        "date",
        ["station", "time_stamp"],
    )


def _write_hourly_means(
    readings: DataFrame, limits: Mapping[str, Range], path: str
) -> DataFrame:
    hourly = aggregate_hourly_means(readings, limits).withColumn(
        "sample_day", utc_day("hour_start")
    )
    stored = write_daily_table(hourly, path, "sample_day", ["station", "hour_start"])
    return stored.drop("sample_day")
