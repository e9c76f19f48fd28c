"""Versioned releases of validated hourly and daily PM2.5, reconciled against input row counts."""

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motevault.jobs.migration import materialize_and_report
from motevault.jobs.publishing import ReconciliationError
from motevault.operators import drift
from motevault.operators.validation import (
    validate_samples,
    validated_days,
    aggregate_validated_hours,
)
from motevault.scratch import materialize, scratch_scope
from motevault.sources.versioned import VersionedFolder


@dataclass(frozen=True)
class Release:
    """The published tables, quarantined rows with rejection reasons, and unreadable files."""

    hourly: DataFrame
    daily: DataFrame
    quarantine: DataFrame
    unreadable_files: DataFrame


def publish_release(readings: DataFrame, legacy_files: DataFrame, root: str) -> Release:
    """Validate current and legacy readings and publish the result as a new version under ``root``.

    All tables in a release become visible atomically, and only after the row counts reconcile. A
    rerun therefore never duplicates or loses data, even if it fails.
    """
    spark = readings.sparkSession
    with VersionedFolder(spark, root).new_version() as version, scratch_scope(spark):
        decoded = materialize_and_report(drift.decode_files(legacy_files))
        rows = readings.unionByName(drift.extract_readings(decoded))
        samples = materialize(validate_samples(rows))
        hourly = materialize(aggregate_validated_hours(samples))
        release = Release(
            hourly=hourly.filter("pm25 IS NOT NULL"),
            daily=validated_days(hourly),
            quarantine=_get_rejected_rows(rows, samples),
            unreadable_files=drift.unreadable_files(decoded),
        )
        for name, table in vars(release).items():
            table.write.parquet(f"{version.path}/{name}")
        _reconcile_row_counts(rows, _open(spark, version.path))
    return latest_release(spark, root)


def latest_release(spark: SparkSession, root: str) -> Release:
    """Return the latest complete release under ``root``."""
    version = VersionedFolder(spark, root).latest()
    if not version:
        raise FileNotFoundError(f"There is no release at {root}")
    return _open(spark, version.path)


def _open(spark: SparkSession, path: str) -> Release:
    return Release(
        *(spark.read.parquet(f"{path}/{field.name}") for field in fields(Release))
    )


def _get_rejected_rows(rows: DataFrame, samples: DataFrame) -> DataFrame:
    null_time_rows = rows.filter("time_stamp IS NULL").selectExpr(
        "station",
        "sensor",
        "date AS filed_under",
        "1L AS row_count",
        "pm2_5_atm_a AS a",
        "pm2_5_atm_b AS b",
        "'no_time' AS reason",
    )
    return samples.filter("reason IS NOT NULL").unionByName(
        null_time_rows, allowMissingColumns=True
    )


def _reconcile_row_counts(rows: DataFrame, release: Release) -> None:
    aggregated_count = release.daily.agg(F.sum("row_count")).first()[0] or 0
    null_time_count = release.quarantine.filter("reason = 'no_time'").count()
    if (input_count := rows.count()) != aggregated_count + null_time_count:
        raise ReconciliationError(
            f"Read {input_count} rows, but used {aggregated_count} and set {null_time_count} aside"
        )
