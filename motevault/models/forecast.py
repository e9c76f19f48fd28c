"""A short-range forecast of hourly PM2.5, with one model for the whole network.

It predicts the change in log PM2.5 from how the current hour compares with the station's recent
means, and from how the station has usually changed at this time of day.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motevault.functions.clock import HOURS_PER_DAY, epoch_hour
from motevault.models.linear import fit_linear
from motevault.operators.averages import STATION_HOUR
from motevault.scratch import materialize

_TRAILING_HOURS = (3, 6, 24, 48)
_STATION_WINDOW = "PARTITION BY station ORDER BY hour"

# A station's usual change starts as if it had seen this many days without any.
_PRIOR_DAYS = 2


def forecast_pm25(
    hourly: DataFrame, cutoff: datetime, horizon_hours: int = 6
) -> DataFrame:
    """Learn from the hours before ``cutoff``, and forecast from each hour after it.

    A forecast uses nothing later than its own hour. ``actual_pm25`` is what happened, if known.
    """
    ahead = f"BETWEEN {horizon_hours} FOLLOWING AND {horizon_hours} FOLLOWING"
    # Only changes that had run their full course by the current hour are known.
    at_this_time = (
        f"OVER (PARTITION BY station, pmod(hour, {HOURS_PER_DAY}) ORDER BY hour "
        f"RANGE BETWEEN UNBOUNDED PRECEDING AND {horizon_hours} PRECEDING)"
    )
    features = {
        f"below_{span}h": f"{_trailing_mean_sql(span)} - level"
        for span in _TRAILING_HOURS
    }
    features["usual_change"] = (
        f"coalesce(sum(change) {at_this_time}, 0) / (count(change) {at_this_time} + {_PRIOR_DAYS})"
    )
    hours = materialize(
        hourly.withColumn("hour", epoch_hour("hour_start"))
        .selectExpr("*", "log1p(pm25) AS level")
        .selectExpr(
            "*", f"max(pm25) OVER ({_STATION_WINDOW} RANGE {ahead}) AS actual_pm25"
        )
        .selectExpr("*", "log1p(actual_pm25) - level AS change")
        .selectExpr("*", *(f"{sql} AS {name}" for name, sql in features.items()))
    )

    # An example is in the past only if the hour that it predicts has ended by the cutoff.
    training = hours.filter(
        F.col("hour_start") <= cutoff - timedelta(hours=horizon_hours + 1)
    )
    change = fit_linear(
        training.filter("change IS NOT NULL"), ["level", *features], "change"
    )
    return hours.filter(F.col("hour_start") >= cutoff).select(
        *STATION_HOUR,
        "pm25",
        "actual_pm25",
        F.greatest(F.expm1(F.col("level") + change), F.lit(0.0)).alias("forecast_pm25"),
    )


def _trailing_mean_sql(hours: int) -> str:
    """The mean level as a difference of running totals; a sliding frame is summed anew each row."""
    so_far = f"OVER ({_STATION_WINDOW})"
    earlier = f"OVER ({_STATION_WINDOW} RANGE BETWEEN UNBOUNDED PRECEDING AND {hours} PRECEDING)"
    total = f"sum(level) {so_far} - coalesce(sum(level) {earlier}, 0)"
    return f"({total}) / (count(*) {so_far} - count(*) {earlier})"
