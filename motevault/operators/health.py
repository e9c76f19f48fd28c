"""Sensor health checks: completeness, outages, faults and accuracy.

Checks on raw time series avoid sorting a whole series in one task. They process short time
buckets in parallel, then combine the few rows at the bucket boundaries.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motevault.functions.clock import hour_of_day, epoch_period, utc_day
from motevault.functions.measures import round_for_comparison, has_variance
from motevault.operators.averages import (
    MIN_HOURS_PER_DAY,
    STATION_HOUR,
    extract_pm25_samples,
)
from motevault.operators.ranking import compute_order_statistics
from motevault.schema import READING_KEYS, STATION_DAY
from motevault.scratch import materialize

# Channels disagree if their difference exceeds both thresholds (µg/m³, fraction of their mean).
_DISAGREEMENT_ABS_THRESHOLD = 5
_DISAGREEMENT_REL_THRESHOLD = 0.7

# A spike exceeds the rolling median by both thresholds (µg/m³, median absolute deviations).
_SPIKE_ABS_THRESHOLD = 20
_SPIKE_DEVIATION_THRESHOLD = 5
# Number of points on each side of the centre of the rolling window.
_SPIKE_WINDOW_RADIUS = 3

_MICROS_PER_SECOND = 1_000_000


def compute_daily_completeness(readings: DataFrame) -> DataFrame:
    """Count null-timestamp, duplicate and wrong-date rows, and hours covered, per station-day."""
    key_counts = readings.groupBy(*READING_KEYS).agg(F.expr("count(*) AS copies"))
    return (
        key_counts.withColumns(
            {
                "on_day": utc_day("time_stamp") == F.col("date"),
                "hour": hour_of_day("time_stamp"),
            }
        )
        .groupBy(*STATION_DAY)
        .agg(
            F.expr("sum(copies) AS row_count"),
            F.expr("sum(if(time_stamp IS NULL, copies, 0)) AS null_time_rows"),
            F.expr("sum(if(time_stamp IS NULL, 0, copies - 1)) AS repeated_rows"),
            F.expr("sum(if(NOT on_day, copies, 0)) AS misfiled_rows"),
            F.expr(
                "bit_count(bit_or(if(on_day, shiftleft(1, hour), 0))) AS hours_covered"
            ),
        )
        .withColumn("complete", F.col("hours_covered") >= MIN_HOURS_PER_DAY)
    )


def reporting_outages(readings: DataFrame, tolerance_seconds: int = 7200) -> DataFrame:
    """Find gaps longer than ``tolerance_seconds`` between a station's consecutive readings.

    Such a gap cannot fit in a time bucket of that length, so only each bucket's first and last
    timestamps are needed. ``sensor_changed`` is true if no sensor reported at both ends of the gap.
    """
    sensor_buckets = materialize(
        readings.filter("time_stamp IS NOT NULL")
        .groupBy(
            "station",
            "sensor",
            epoch_period("time_stamp", tolerance_seconds).alias("block"),
        )
        .agg(F.expr("min(time_stamp) AS opens"), F.expr("max(time_stamp) AS closes"))
    )
    outages = (
        sensor_buckets.groupBy("station", "block")
        .agg(F.expr("min(opens) AS opens"), F.expr("max(closes) AS last_seen"))
        .selectExpr(
            "station",
            "last_seen",
            "lead(opens) OVER (PARTITION BY station ORDER BY block) AS next_seen",
        )
        .withColumn("gap", F.expr("unix_micros(next_seen) - unix_micros(last_seen)"))
        .filter(f"gap > {tolerance_seconds * _MICROS_PER_SECOND}")
    )
    before = sensor_buckets.selectExpr("station", "sensor", "closes AS last_seen")
    after = sensor_buckets.selectExpr(
        "station", "sensor", "opens AS next_seen", "true AS returned"
    )
    return (
        outages.join(before, ["station", "last_seen"])
        .join(after, ["station", "next_seen", "sensor"], "left")
        .groupBy("station", "last_seen", "next_seen")
        .agg(
            F.expr(f"max(gap) div {_MICROS_PER_SECOND} AS gap_seconds"),
            F.expr("count(returned) = 0 AS sensor_changed"),
        )
    )


def channels_disagree(a: Column, b: Column) -> Column:
    """Check whether two PM2.5 values differ by more than the absolute and relative thresholds."""
    abs_diff = F.abs(a - b)
    return (
        # Compare unrounded values first so that most rows short-circuit before rounding.
        (abs_diff > _DISAGREEMENT_ABS_THRESHOLD)
        & (round_for_comparison(abs_diff) > _DISAGREEMENT_ABS_THRESHOLD)
        & (
            round_for_comparison(abs_diff)
            > round_for_comparison((a + b) / 2 * _DISAGREEMENT_REL_THRESHOLD)
        )
    )


def compute_channel_agreement(readings: DataFrame) -> DataFrame:
    """Compare the PM2.5 channels per sensor-day, flagging days where over 10% of pairs disagree."""
    a, b = F.col("pm2_5_atm_a"), F.col("pm2_5_atm_b")
    abs_diff = F.abs(a - b)
    return (
        readings.groupBy("station", "sensor", "date")
        .agg(
            F.count(abs_diff).alias("pair_count"),
            F.count_if(a.isNull() != b.isNull()).alias("single_count"),
            F.avg(F.when(b.isNotNull(), a)).alias("mean_a"),
            F.avg(F.when(a.isNotNull(), b)).alias("mean_b"),
            F.avg(abs_diff).alias("mean_abs_diff"),
            F.count(F.when(channels_disagree(a, b), True)).alias("disagree_count"),
        )
        .withColumn("suspect", F.expr("10 * disagree_count > pair_count"))
    )


def find_stuck_runs(
    readings: DataFrame, min_points: int = 6, min_hours: int = 6
) -> DataFrame:
    """Find runs where a PM2.5 channel reports a constant value for at least ``min_hours``."""
    series_keys = ["station", "sensor", "variable_name"]
    day_window = Window.partitionBy(*series_keys, "day").orderBy("run_start")
    points = (
        readings.filter("time_stamp IS NOT NULL")
        .groupBy("station", "sensor", F.col("time_stamp").alias("run_start"))
        .agg(
            F.max("pm2_5_atm_a").alias("pm2_5_atm_a"),
            F.max("pm2_5_atm_b").alias("pm2_5_atm_b"),
        )
        .unpivot(
            ["station", "sensor", "run_start"], None, "variable_name", "stuck_value"
        )
        .filter("stuck_value IS NOT NULL")
        .withColumn("day", utc_day("run_start"))
        .select(
            "*",
            (F.lag("stuck_value").over(day_window) == F.col("stuck_value")).alias(
                "continues"
            ),
            (F.lead("stuck_value").over(day_window) == F.col("stuck_value")).alias(
                "goes_on"
            ),
        )
        .selectExpr(
            "*", "continues IS NULL AS opens_day", "goes_on IS NULL AS closes_day"
        )
        # Most points differ from both adjacent points and can be dropped early.
        .filter("continues OR goes_on OR opens_day OR closes_day")
        .selectExpr("*", "run_start AS run_end", "1 AS point_count")
    )
    meets_min_duration = f"run_end >= run_start + INTERVAL {min_hours} HOURS"

    # Only a day's first and last runs can cross a day boundary; the others are already complete.
    previous_value = F.lag("stuck_value").over(
        Window.partitionBy(*series_keys).orderBy("run_start")
    )
    daily_runs = (
        _merge_runs(points, [*series_keys, "day"])
        .filter(f"opens_day OR closes_day OR {meets_min_duration}")
        .withColumn(
            "continues", F.col("opens_day") & (previous_value == F.col("stuck_value"))
        )
    )
    return (
        _merge_runs(daily_runs, series_keys)
        .filter(f"point_count >= {min_points} AND {meets_min_duration}")
        .select(*series_keys, "run_start", "run_end", "stuck_value", "point_count")
    )


def pm25_spikes(readings: DataFrame) -> DataFrame:
    """Find PM2.5 values far above the median of a centred seven-point rolling window."""
    series_keys = ["station", "sensor"]
    day_window = Window.partitionBy(*series_keys, "day").orderBy("time_stamp")

    def is_near_boundary(offset: int) -> Column:
        return (
            F.lag("pm25", offset).over(day_window)
            + F.lead("pm25", offset).over(day_window)
        ).isNull()

    points = (
        extract_pm25_samples(readings)
        .groupBy(*series_keys, "time_stamp")
        .agg(F.avg("pm25").alias("pm25"))
        .withColumn("day", utc_day("time_stamp"))
    )
    intraday = _with_adjacent_values(points, [*series_keys, "day"])
    # Windows that cross a day boundary only need points within twice the radius of a boundary.
    boundary_points = points.withColumns(
        {
            "is_cut_off": is_near_boundary(_SPIKE_WINDOW_RADIUS),
            "is_needed": is_near_boundary(2 * _SPIKE_WINDOW_RADIUS),
        }
    ).filter("is_needed")
    cross_day = (
        _with_adjacent_values(boundary_points, series_keys)
        .filter("is_cut_off")
        .select(*intraday.columns)
    )

    excess = round_for_comparison(F.col("pm25") - F.col("window_median"))
    deviations_sql = (
        "sort_array(transform(surroundings, value -> abs(value - window_median)))"
    )
    return (
        intraday.union(cross_day)
        .filter(f"pm25 - array_min(surroundings) > {_SPIKE_ABS_THRESHOLD}")
        .filter(
            f"surroundings[0] IS NOT NULL AND surroundings[{2 * _SPIKE_WINDOW_RADIUS}] IS NOT NULL"
        )
        .withColumn("window_median", F.sort_array("surroundings")[_SPIKE_WINDOW_RADIUS])
        .withColumn("deviation", F.expr(f"{deviations_sql}[{_SPIKE_WINDOW_RADIUS}]"))
        .filter(excess > _SPIKE_ABS_THRESHOLD)
        .filter(
            excess
            > round_for_comparison(F.col("deviation") * _SPIKE_DEVIATION_THRESHOLD)
        )
        .select(*series_keys, "time_stamp", "pm25", "window_median")
    )


def collocation_comparison(readings: DataFrame, min_sensors: int = 3) -> DataFrame:
    """Compare each sensor with the hourly median of all sensors collocated at its station."""
    sensor_hours = materialize(
        extract_pm25_samples(readings)
        .groupBy(*STATION_HOUR, "sensor")
        .agg(F.avg("pm25").alias("pm25"))
    )
    median_ranks = {"lower": "(total_rows + 1) div 2", "upper": "total_rows div 2 + 1"}
    consensus = materialize(
        compute_order_statistics(sensor_hours, STATION_HOUR, "pm25", median_ranks)
        .filter(f"total_rows >= {min_sensors}")
        .selectExpr(*STATION_HOUR, "(lower + upper) / 2 AS consensus")
    )
    return (
        sensor_hours.join(consensus, STATION_HOUR)
        .groupBy("station", "sensor")
        .agg(
            F.expr("count(*) AS hour_count"),
            F.expr("avg(pm25) AS mean_pm25"),
            F.expr("avg(consensus) AS mean_consensus"),
            F.expr("try_divide(avg(pm25), avg(consensus)) AS gain"),
            F.expr("sqrt(avg(pow(pm25 - consensus, 2))) AS rmse"),
        )
    )


def compare_with_reference(
    hourly: DataFrame, reference: DataFrame, min_hours: int = 24
) -> DataFrame:
    """Compare each station's hourly PM2.5 with the reference instrument at its site.

    Regression metrics are null with fewer than ``min_hours`` hours or if either series is constant.
    """
    can_fit = (
        (F.count("*") >= min_hours)
        & has_variance("pm25")
        & has_variance("reference_pm25")
    )
    regression_metrics = {
        "slope": F.regr_slope("pm25", "reference_pm25"),
        "intercept": F.regr_intercept("pm25", "reference_pm25"),
        "r_squared": F.regr_r2("pm25", "reference_pm25"),
    }
    return (
        hourly.join(reference, STATION_HOUR)
        .groupBy("station")
        .agg(
            F.expr("count(*) AS hour_count"),
            F.expr("avg(pm25) AS mean_pm25"),
            F.expr("avg(reference_pm25) AS mean_reference"),
            F.expr("sqrt(avg(pow(pm25 - reference_pm25, 2))) AS rmse"),
            *(
                F.when(can_fit, metric).alias(name)
                for name, metric in regression_metrics.items()
            ),
        )
    )


def _merge_runs(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Merge each run flagged with ``continues`` into the preceding run."""
    cumulative_window = Window.partitionBy(*keys).orderBy("run_start")
    return (
        runs.withColumn(
            "run_no",
            F.count_if(F.expr("continues IS NOT TRUE")).over(cumulative_window),
        )
        .groupBy(*keys, "run_no", "stuck_value")
        .agg(
            F.expr("min(run_start) AS run_start"),
            F.expr("max(run_end) AS run_end"),
            F.expr("sum(point_count) AS point_count"),
            F.expr("bool_or(opens_day) AS opens_day"),
            F.expr("bool_or(closes_day) AS closes_day"),
        )
    )


def _with_adjacent_values(points: DataFrame, keys: list[str]) -> DataFrame:
    over_clause = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY time_stamp)"
    offsets = range(-_SPIKE_WINDOW_RADIUS, _SPIKE_WINDOW_RADIUS + 1)
    values_sql = ", ".join(f"lead(pm25, {offset}) {over_clause}" for offset in offsets)
    return points.withColumn("surroundings", F.expr(f"array({values_sql})"))
