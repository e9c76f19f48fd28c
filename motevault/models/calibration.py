"""Calibration of sensor PM2.5 against reference instruments.

Optical sensor bias is multiplicative rather than additive, and depends mostly on humidity. The
model is therefore linear in log space.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motevault.functions.measures import (
    HUMIDITY_RANGE,
    PM25_RANGE,
    TEMPERATURE_RANGE,
    channel_mean,
    in_range_sql,
)
from motevault.models.linear import fit_linear
from motevault.operators.averages import (
    STATION_HOUR,
    aggregate_hourly_reference,
    extract_pm25_samples,
)
from motevault.scratch import materialize

# Missing weather values default to typical conditions: 50% humidity and 60 °F.
_FEATURE_EXPRESSIONS = {
    "level": "log1p(pm25)",
    "channel_fault": "log1p(cautious_pm25) - log1p(pm25)",
    "dampness": "coalesce(humidity - 50, 0) / 50",
    "dampness_squared": "dampness * dampness",
    "dampness_by_level": "dampness * level",
    "warmth": "coalesce(temperature - 60, 0) / 50",
}


def calibrate_pm25(
    readings: DataFrame, monitor_hours: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on hours before ``cutoff`` and calibrate each station's hourly PM2.5 from then on."""
    # A faulty channel reads either zero or too high, so the lower nonzero value is more reliable.
    valid_channel_exprs = [
        f"if({in_range_sql(name, PM25_RANGE)}, nullif({name}, 0), NULL)"
        for name in ("pm2_5_atm_a", "pm2_5_atm_b")
    ]
    hourly_features = materialize(
        extract_pm25_samples(readings)
        .groupBy(*STATION_HOUR)
        .agg(
            F.expr("avg(pm25) AS pm25"),
            F.expr(
                f"avg(coalesce(least({', '.join(valid_channel_exprs)}), 0)) AS cautious_pm25"
            ),
            F.avg(channel_mean("humidity", HUMIDITY_RANGE)).alias("humidity"),
            F.avg(channel_mean("temperature", TEMPERATURE_RANGE)).alias("temperature"),
        )
        .selectExpr(
            *STATION_HOUR,
            "pm25",
            *(f"{sql} AS {name}" for name, sql in _FEATURE_EXPRESSIONS.items()),
        )
        .join(aggregate_hourly_reference(monitor_hours), STATION_HOUR, "left")
        .withColumn("correction", F.expr("log1p(reference_pm25) - level"))
    )
    is_before_cutoff = F.col("hour_start") < cutoff
    training = hourly_features.filter(is_before_cutoff).filter("correction IS NOT NULL")
    calibrated = F.expm1(
        F.col("level") + fit_linear(training, list(_FEATURE_EXPRESSIONS), "correction")
    )
    return hourly_features.filter(~is_before_cutoff).select(
        *STATION_HOUR,
        "pm25",
        "reference_pm25",
        F.greatest(calibrated, F.lit(0.0)).alias("calibrated_pm25"),
    )
