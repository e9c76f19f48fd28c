"""Merge, validate and humidity-correct raw PM2.5 readings for publication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motevault.functions.clock import utc_day, utc_hour
from motevault.functions.measures import HUMIDITY_RANGE, PM25_RANGE, Range, in_range_sql
from motevault.operators.air_quality import CORRECTED_PM25
from motevault.operators.averages import MIN_HOURS_PER_DAY
from motevault.operators.health import channels_disagree

_COUNT_COLUMNS = ("row_count", "sample_count", "incomplete_count", "disagree_count")


def validate_samples(readings: DataFrame) -> DataFrame:
    """Average in-range values into one sample per station, sensor and timestamp, and validate it.

    ``reason`` is ``incomplete`` if channel ``a``, channel ``b`` or ``humidity`` is missing,
    ``disagrees`` if the channels disagree, and null for accepted samples. Rows with a null
    timestamp are dropped.
    """
    humidity_a, humidity_b = (
        _valid_or_null_sql(f"humidity_{channel}", HUMIDITY_RANGE) for channel in "ab"
    )
    humidity_sum = f"zeroifnull(sum({humidity_a})) + zeroifnull(sum({humidity_b}))"
    incomplete = F.expr("a IS NULL OR b IS NULL OR humidity IS NULL")
    disagrees = channels_disagree(F.col("a"), F.col("b"))
    return (
        readings.filter("time_stamp IS NOT NULL")
        .groupBy("station", "sensor", "time_stamp")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"avg({_valid_or_null_sql('pm2_5_atm_a', PM25_RANGE)}) AS a"),
            F.expr(f"avg({_valid_or_null_sql('pm2_5_atm_b', PM25_RANGE)}) AS b"),
            F.expr(
                f"try_divide({humidity_sum}, count({humidity_a}) + count({humidity_b})) AS humidity"
            ),
        )
        .withColumn(
            "reason", F.when(incomplete, "incomplete").when(disagrees, "disagrees")
        )
    )


def aggregate_validated_hours(samples: DataFrame) -> DataFrame:
    """Compute counts per station-hour and the corrected ``pm25`` of any accepted samples."""
    return (
        samples.groupBy("station", utc_hour("time_stamp").alias("hour_start"))
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("count(*) AS sample_count"),
            F.expr("count_if(reason = 'incomplete') AS incomplete_count"),
            F.expr("count_if(reason = 'disagrees') AS disagree_count"),
            F.expr("avg(if(reason IS NULL, (a + b) / 2, NULL)) AS pm25"),
            F.expr("avg(if(reason IS NULL, humidity, NULL)) AS humidity"),
        )
        .withColumn("pm25", F.expr(CORRECTED_PM25))
    )


def validated_days(hours: DataFrame) -> DataFrame:
    """Compute counts and mean hourly ``pm25`` per station-day; too few hours give a null mean."""
    return hours.groupBy("station", utc_day("hour_start").alias("sample_day")).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in _COUNT_COLUMNS),
        F.expr("int(count(pm25)) AS hour_count"),
        F.expr(f"if(count(pm25) >= {MIN_HOURS_PER_DAY}, avg(pm25), NULL) AS pm25"),
    )


def _valid_or_null_sql(measure: str, valid_range: Range) -> str:
    return f"if({in_range_sql(measure, valid_range)}, {measure}, NULL)"
