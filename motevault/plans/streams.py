"""Streaming plans that replay their input in batches and restart the query between batches."""

from pyspark.sql import DataFrame, SparkSession

from motevault.plans.inputs import Inputs, resolve_output_folder
from motevault.scratch import materialize
from motevault.sources.archive import scan_archive
from motevault.sources.tables import read_or_empty
from motevault.streaming import readings, responses
from motevault.streaming.coverage import StationCoverage
from motevault.streaming.pairing import MonitorPairs
from motevault.streaming.replay import (
    assign_deliveries_by_hash,
    assign_deliveries_by_range,
    replay,
)
from motevault.streaming.runner import LiveTable, StreamRunner


def stream_archive(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Archive complete-day responses as they arrive, skipping days that are already archived."""
    inputs, output = Inputs(spark, tables), resolve_output_folder(spark, output)
    runner = _create_runner(spark, output)
    landing_path = f"{output}/landing"
    archive_path = f"{output}/archive"
    inventory = materialize(inputs.inventory())
    replay(
        {
            landing_path: assign_deliveries_by_range(
                inputs.table("history_responses"), "response_id"
            )
        },
        lambda: responses.stream_archive(
            runner, landing_path, archive_path, f"{output}/quarantine", inventory
        ),
    )
    return scan_archive(spark, archive_path, in_tasks=True)


def stream_distinct_samples(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Deduplicate samples from overlapping and repeated responses into a PM2.5 feed."""
    inputs, output = Inputs(spark, tables), resolve_output_folder(spark, output)
    landing_path = f"{output}/landing"
    feed_path = f"{output}/feed"
    replay(
        {
            landing_path: assign_deliveries_by_range(
                inputs.table("history_responses"), "response_id"
            )
        },
        lambda: responses.stream_distinct_samples(
            _create_runner(spark, output), landing_path, feed_path
        ),
    )
    return read_or_empty(spark, feed_path, responses.FEED_SCHEMA).drop("sample_day")


def stream_station_coverage(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each station's archived dates from storage notifications."""
    notifications = assign_deliveries_by_hash(
        Inputs(spark, tables).table("archive_objects"), "object_key"
    )
    return _replay_into_table(StationCoverage, notifications, output)


def stream_hourly_pm25(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Incrementally aggregate hourly PM2.5 per station, including arbitrarily late readings."""
    return _replay_into_table(
        readings.HourlyPm25, _load_pm25_readings(Inputs(spark, tables)), output
    )


def stream_latest_conditions(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Maintain each station's latest PM2.5 reading for a live map, and flag stale stations."""
    return _replay_into_table(
        readings.LatestConditions, _load_pm25_readings(Inputs(spark, tables)), output
    )


def stream_smoke_alerts(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Sessionize unhealthy PM2.5 readings into alerts, extending and merging them on late data."""
    return _replay_into_table(
        readings.SmokeAlerts, _load_pm25_readings(Inputs(spark, tables)), output
    )


def stream_monitor_pairs(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Join the sample stream to the reference monitor stream by station and hour."""
    inputs, output = Inputs(spark, tables), resolve_output_folder(spark, output)
    readings_path = f"{output}/readings"
    monitors_path = f"{output}/monitors"
    pairs = MonitorPairs(spark, f"{output}/table")
    replay(
        {
            readings_path: _load_pm25_readings(inputs),
            monitors_path: assign_deliveries_by_hash(
                inputs.table("monitor_hours"), "station", "hour_start"
            ),
        },
        lambda: pairs.follow(
            _create_runner(spark, output), readings_path, monitors_path
        ),
    )
    return pairs.read()


def _create_runner(spark: SparkSession, output: str) -> StreamRunner:
    return StreamRunner(spark, f"{output}/checkpoint")


def _load_pm25_readings(inputs: Inputs) -> DataFrame:
    """Load readings with only the columns the PM2.5 jobs need, and assign replay batches."""
    pm25_readings = inputs.readings().select(
        "station", "sensor", "time_stamp", "pm2_5_atm_a", "pm2_5_atm_b"
    )
    return assign_deliveries_by_hash(pm25_readings, *pm25_readings.columns)


def _replay_into_table(
    kind: type[LiveTable], deliveries: DataFrame, output: str | None
) -> DataFrame:
    spark = deliveries.sparkSession
    output = resolve_output_folder(spark, output)
    table = kind(spark, f"{output}/table")
    landing_path = f"{output}/landing"
    replay(
        {landing_path: deliveries},
        lambda: table.follow(_create_runner(spark, output), landing_path),
    )
    return table.read()
