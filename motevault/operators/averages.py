"""Aggregation of raw samples into the hourly and daily means used by most analyses.

Hours and days come from a sample's UTC timestamp, never from its partition date. After hourly
aggregation, a station's row count is bounded by the time range regardless of its number of sensors,
so downstream windows can safely partition by station.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motevault.functions.clock import HOURS_PER_DAY, epoch_hour, utc_day, utc_hour
from motevault.functions.measures import PM25_RANGE, Range, channel_mean, in_range_sql

STATION_HOUR = ["station", "hour_start"]

# Completeness threshold: a day is valid if at least 75% of its hours have a value.
MIN_HOURS_PER_DAY = 18

# Maps each column of the hourly table to the quantity it averages.
HOURLY_QUANTITIES = {
    "pm1": "pm1_0_atm",
    "pm25": "pm2_5_atm",
    "pm10": "pm10_0_atm",
    "humidity": "humidity",
    "temperature": "temperature",
    "pressure": "pressure",
}


def extract_pm25_samples(readings: DataFrame) -> DataFrame:
    """Add ``pm25`` and ``hour_start``, keeping rows with a timestamp and a valid PM2.5 channel."""
    return readings.withColumns(
        {
            "pm25": channel_mean("pm2_5_atm", PM25_RANGE),
            "hour_start": utc_hour("time_stamp"),
        }
    ).filter("time_stamp IS NOT NULL AND pm25 IS NOT NULL")


def hourly_pm25(readings: DataFrame) -> DataFrame:
    """Compute the mean ``pm25`` per ``station`` and ``hour_start``."""
    return (
        extract_pm25_samples(readings)
        .groupBy(*STATION_HOUR)
        .agg(F.expr("avg(pm25) AS pm25"))
    )


def aggregate_daily_pm25(hourly: DataFrame) -> DataFrame:
    """Average hourly PM2.5 per ``station`` and ``sample_day``, dropping days with too few hours."""
    return (
        hourly.groupBy("station", utc_day("hour_start").alias("sample_day"))
        .agg(F.expr("int(count(*)) AS hour_count"), F.expr("avg(pm25) AS pm25"))
        .filter(f"hour_count >= {MIN_HOURS_PER_DAY}")
    )


def pack_daily_arrays(hourly: DataFrame, margin_hours: int = 0) -> DataFrame:
    """Pack hourly PM2.5 values into one ``hours`` array per station and epoch ``day``.

    This cuts the rows shuffled in joins between stations by a factor of 24. The array has nulls for
    missing hours and extends ``margin_hours`` into each adjacent day.
    """
    first_day, last_day = (
        f"floor((hour {sign} {margin_hours}) / {HOURS_PER_DAY})" for sign in "-+"
    )
    hour_offsets = f"sequence({-margin_hours}, {HOURS_PER_DAY - 1 + margin_hours})"
    return (
        hourly.withColumn("hour", epoch_hour("hour_start"))
        .selectExpr("*", f"explode(sequence({first_day}, {last_day})) AS day")
        .groupBy("station", "day")
        .agg(F.expr("map_from_entries(collect_list(struct(hour, pm25))) AS by_hour"))
        .selectExpr(
            "station",
            "day",
            f"transform({hour_offsets}, slot -> by_hour[day * {HOURS_PER_DAY} + slot]) AS hours",
        )
    )


def filter_valid_references(monitor_hours: DataFrame) -> DataFrame:
    """Keep reference monitor rows with in-range PM2.5, which excludes error codes."""
    return monitor_hours.filter(in_range_sql("reference_pm25", PM25_RANGE))


def aggregate_hourly_reference(monitor_hours: DataFrame) -> DataFrame:
    """Compute the mean ``reference_pm25`` per ``station`` and ``hour_start``."""
    return (
        filter_valid_references(monitor_hours)
        .groupBy("station", utc_hour("hour_start").alias("hour_start"))
        .agg(F.expr("avg(reference_pm25) AS reference_pm25"))
    )


def aggregate_hourly_means(
    readings: DataFrame, valid_ranges: Mapping[str, Range]
) -> DataFrame:
    """Average particulate and weather measures per station and hour, using only in-range values."""
    means = [
        F.avg(
            channel_mean(
                quantity, valid_ranges[f"{quantity}_a"], valid_ranges[f"{quantity}_b"]
            )
        ).alias(name)
        for name, quantity in HOURLY_QUANTITIES.items()
    ]
    return (
        readings.filter("time_stamp IS NOT NULL")
        .groupBy("station", utc_hour("time_stamp").alias("hour_start"))
        .agg(F.expr("count(*) AS row_count"), *means)
    )
