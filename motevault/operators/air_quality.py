"""Per-station air quality metrics: indices, rolling means, exceedance episodes and reports."""

from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from motevault.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    epoch_hour,
    hour_of_day,
    epoch_period,
    utc_day,
)
from motevault.functions.measures import (
    HUMIDITY_RANGE,
    channel_mean,
    round_for_comparison,
)
from motevault.operators.averages import STATION_HOUR, extract_pm25_samples
from motevault.operators.ranking import number_rows
from motevault.scratch import materialize, materialize_with_metrics
from motevault.session import get_task_count


class AqiBreakpoint(NamedTuple):
    """Linear mapping from a daily PM2.5 range (``low`` to ``high``, in ug/m^3) to an AQI range."""

    low: float
    high: float
    index_low: int
    index_high: int
    category: str


# The breakpoints of the US air quality index for PM2.5, as revised in 2024.
AQI_BREAKPOINTS = (
    AqiBreakpoint(0.0, 9.0, 0, 50, "good"),
    AqiBreakpoint(9.1, 35.4, 51, 100, "moderate"),
    AqiBreakpoint(35.5, 55.4, 101, 150, "sensitive"),
    AqiBreakpoint(55.5, 125.4, 151, 200, "unhealthy"),
    AqiBreakpoint(125.5, 225.4, 201, 300, "very_unhealthy"),
    AqiBreakpoint(225.5, 325.4, 301, 500, "hazardous"),
)
HIGH_PM25 = 35.4
UNHEALTHY_PM25 = 55.4
DAILY_STANDARD_PM25 = 35.0

# Standard relative humidity correction for optical PM2.5 sensors.
_HUMIDITY_CORRECTION = "0.524D * pm25 - 0.0862D * humidity + 5.75D"
CORRECTED_PM25 = f"if(humidity IS NULL, NULL, greatest({_HUMIDITY_CORRECTION}, 0))"

_NOWCAST_HOURS = 12
_NOWCAST_MIN_WEIGHT = 0.5

# Rolling windows are computed in multi-day blocks, each with a one-day lookback overlap. The sample
# limit amounts to a few MB and fits a station with four sensors reporting every two minutes.
_BLOCK_DAYS = 7
MAX_BLOCK_SAMPLES = 25_000
_MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000

# Partial aggregates over samples with the same station and timestamp.
_TIMESTAMP_AGGREGATES = {
    "samples": "count(*)",
    "total": "sum(pm25)",
    "peak": "max(pm25)",
}

# Maps each size class (in microns) to channel A's count of particles of that size or larger.
SIZE_CLASSES = {
    "0.3": "count_0_3_um_a",
    "0.5": "count_0_5_um_a",
    "1.0": "count_1_0_um_a",
    "2.5": "count_2_5_um_a",
    "5.0": "count_5_0_um_a",
    "10.0": "count_10_0_um_a",
}


def compute_air_quality_index(daily: DataFrame) -> DataFrame:
    """Compute the AQI and health category for each station-day.

    The concentration is truncated to tenths and the rest uses integer arithmetic, so boundary
    values fall in the correct category.
    """
    index_cases, category_cases = [], []
    for band in AQI_BREAKPOINTS:
        low = round(band.low * 10)
        high = round(band.high * 10)
        rise = band.index_high - band.index_low
        run = high - low
        index_sql = (
            f"{band.index_low} + (2 * {rise} * (tenths - {low}) + {run}) div {2 * run}"
        )
        index_cases.append(f"WHEN tenths <= {high} THEN {index_sql}")
        category_cases.append(f"WHEN tenths <= {high} THEN '{band.category}'")
    top_band = AQI_BREAKPOINTS[-1]
    tenths = F.floor(round_for_comparison("pm25").cast("decimal(12, 6)") * 10).cast(
        "int"
    )
    return daily.withColumn("tenths", tenths).selectExpr(
        "station",
        "sample_day",
        "hour_count",
        "tenths / 10D AS concentration",
        f"int(CASE {' '.join(index_cases)} ELSE {top_band.index_high} END) AS aqi",
        f"CASE {' '.join(category_cases)} ELSE '{top_band.category}' END AS category",
    )


def compute_nowcast(hourly: DataFrame) -> DataFrame:
    """Compute the NowCast, a 12-hour weighted mean whose weights decay faster as values vary more.

    The result is null unless at least two of the latest three hours have a value.
    """
    station_window = Window.partitionBy("station").orderBy("hour")
    lookback = station_window.rangeBetween(1 - _NOWCAST_HOURS, 0)
    min_max_ratio = F.coalesce(
        F.try_divide(F.min("pm25").over(lookback), F.max("pm25").over(lookback)),
        F.lit(1.0),
    )
    weight_sql = "pow(decay, hour - past.hour)"
    return (
        hourly.withColumn("hour", epoch_hour("hour_start"))
        .withColumns(
            {
                "history": F.collect_list(F.struct("hour", "pm25")).over(lookback),
                "decay": F.greatest(min_max_ratio, F.lit(_NOWCAST_MIN_WEIGHT)),
                "recent_hours": F.count("*").over(station_window.rangeBetween(-2, 0)),
            }
        )
        .selectExpr(
            *STATION_HOUR,
            "pm25",
            "size(history) AS hour_count",
            f"""CASE WHEN recent_hours >= 2 THEN
                aggregate(history, 0D, (total, past) -> total + {weight_sql} * past.pm25)
                / aggregate(history, 0D, (total, past) -> total + {weight_sql})
            END AS nowcast""",
        )
    )


def apply_humidity_correction(readings: DataFrame) -> DataFrame:
    """Correct hourly PM2.5 for humidity, which swells particles and biases readings upward."""
    return (
        extract_pm25_samples(readings)
        .groupBy(*STATION_HOUR)
        .agg(
            F.avg("pm25").alias("pm25"),
            F.avg(channel_mean("humidity", HUMIDITY_RANGE)).alias("humidity"),
        )
        .selectExpr("*", f"{CORRECTED_PM25} AS corrected_pm25")
    )


def compute_rolling_24h_stats(
    readings: DataFrame, max_block_samples: int = MAX_BLOCK_SAMPLES
) -> DataFrame:
    """Compute the trailing 24-hour PM2.5 count, mean and maximum per station and timestamp.

    Samples are normally shuffled once, in weekly blocks. Block sizes are counted first to detect
    skew: a station is skewed if any block exceeds ``max_block_samples`` or twice the average rows
    per task. Skewed stations are pre-aggregated by timestamp and partitioned by day to spread the
    work across tasks.
    """
    block = epoch_period("time_stamp", _BLOCK_DAYS * SECONDS_PER_DAY).alias("block")
    block_sizes, metrics = materialize_with_metrics(
        readings.groupBy("station", block).count(),
        total=F.expr("coalesce(sum(count), 0)"),
        largest=F.expr("coalesce(max(count), 0)"),
    )
    skew_threshold = min(
        max_block_samples, 2 * metrics["total"] // get_task_count(readings.sparkSession)
    )
    samples = extract_pm25_samples(readings).select("station", "time_stamp", "pm25")
    if metrics["largest"] <= skew_threshold:
        return _compute_rolling_by_block(samples)

    skewed_stations = materialize(
        block_sizes.filter(f"count > {skew_threshold}").select("station").distinct()
    )
    return _compute_rolling_by_block(
        samples.join(skewed_stations, "station", "left_anti")
    ).unionByName(
        _compute_rolling_by_day(samples.join(skewed_stations, "station", "left_semi"))
    )


def filter_exceedance_hours(
    hourly: DataFrame, threshold: float = HIGH_PM25
) -> DataFrame:
    """Return the station-hours above ``threshold``, with the epoch hour added as ``hour``."""
    return hourly.filter(round_for_comparison("pm25") > threshold).withColumn(
        "hour", epoch_hour("hour_start")
    )


def find_exceedance_episodes(
    hourly: DataFrame, threshold: float = HIGH_PM25, min_hours: int = 3
) -> DataFrame:
    """Find each station's runs of at least ``min_hours`` consecutive hours above ``threshold``."""
    # Gaps and islands: the hour minus its row number is constant across consecutive hours.
    episode_id = F.expr("hour - row_number() OVER (PARTITION BY station ORDER BY hour)")
    return (
        filter_exceedance_hours(hourly, threshold)
        .withColumn("episode", episode_id)
        .groupBy("station", "episode")
        .agg(
            F.expr("min(hour_start) AS first_hour"),
            F.expr("max(hour_start) AS last_hour"),
            F.expr("count(*) AS hour_count"),
            F.expr("avg(pm25) AS mean_pm25"),
            F.expr("max(pm25) AS peak_pm25"),
            F.min_by(
                "hour_start", F.struct(-round_for_comparison("pm25"), "hour")
            ).alias("peak_hour"),
        )
        .filter(f"hour_count >= {min_hours}")
        .drop("episode")
    )


def interpolate_gaps(hourly: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Fill gaps of up to ``max_gap_hours`` in the hourly series by linear interpolation."""
    window_sql = "OVER (PARTITION BY station ORDER BY hour)"
    return (
        hourly.withColumn("hour", epoch_hour("hour_start"))
        .selectExpr(
            "*",
            f"lead(hour) {window_sql} - hour AS run",
            f"lead(pm25) {window_sql} - pm25 AS rise",
        )
        .selectExpr("*", f"if(run - 1 <= {max_gap_hours}, run - 1, 0) AS bridged")
        .selectExpr("*", "explode(sequence(0, bridged)) AS step")
        .selectExpr(
            "station",
            f"timestamp_seconds((hour + step) * {SECONDS_PER_HOUR}) AS hour_start",
            "if(step = 0, pm25, pm25 + rise * step / run) AS pm25",
            "step > 0 AS filled",
        )
    )


def build_period_report(daily: DataFrame) -> DataFrame:
    """Summarize daily PM2.5 at the station-month, station, month and network grains.

    The 98th percentile uses the nearest-rank method, as regulations require an observed value.
    """
    group_keys = ["grain", "station", "month_start"]
    daily_by_grain = materialize(daily).selectExpr(
        """stack(4,
            'station_month', station, trunc(sample_day, 'month'),
            'station', station, date(NULL),
            'month', string(NULL), trunc(sample_day, 'month'),
            'network', string(NULL), date(NULL)
        ) AS (grain, station, month_start)""",
        "pm25",
    )
    return (
        number_rows(daily_by_grain, group_keys, ["pm25"])
        .groupBy(*group_keys)
        .agg(
            F.expr("count(*) AS day_count"),
            F.expr("avg(pm25) AS mean_pm25"),
            F.expr(
                "max(if(row_no = (98 * total_rows + 99) div 100, pm25, NULL)) AS p98_pm25"
            ),
            F.expr("max(pm25) AS max_pm25"),
            F.count_if(round_for_comparison("pm25") > DAILY_STANDARD_PM25).alias(
                "days_over_35"
            ),
        )
    )


def compute_diurnal_profile(hourly: DataFrame) -> DataFrame:
    """Summarize PM2.5 by station and hour of day. Each group has one value per calendar day."""
    return (
        hourly.groupBy("station", hour_of_day("hour_start").alias("hour_of_day"))
        .agg(
            F.expr("count(*) AS day_count"),
            F.expr("avg(pm25) AS mean_pm25"),
            F.expr("percentile(pm25, array(0.5, 0.9)) AS quantiles"),
        )
        .selectExpr("*", "quantiles[0] AS median_pm25", "quantiles[1] AS p90_pm25")
        .drop("quantiles")
    )


def compute_particle_size_profile(readings: DataFrame) -> DataFrame:
    """Compute each size class's share per station and date, using rows with consistent counts."""
    count_columns = list(SIZE_CLASSES.values())
    bin_counts = [
        f"{column} - {next_column}"
        for column, next_column in pairwise([*count_columns, "0"])
    ]
    stack_args = ", ".join(
        f"'{name}', amounts[{index}]" for index, name in enumerate(SIZE_CLASSES)
    )
    return (
        readings.filter(" AND ".join(f"{count} >= 0" for count in bin_counts))
        .groupBy("station", "date")
        .agg(
            F.expr("count(*) AS sample_count"),
            F.expr(
                f"array({', '.join(f'sum({count})' for count in bin_counts)}) AS amounts"
            ),
            F.sum(count_columns[0]).alias("all_sizes"),
        )
        .selectExpr(
            "*", f"stack({len(count_columns)}, {stack_args}) AS (size_class, amount)"
        )
        .selectExpr(
            "station",
            "date",
            "size_class",
            "sample_count",
            "amount / sample_count AS mean_count",
            "try_divide(amount, all_sizes) AS share",
        )
    )


def summarize_haze(readings: DataFrame) -> DataFrame:
    """Compute each station's mean haze over all days, the clearest 20% and the haziest 20%."""
    daily_haze = (
        readings.filter("time_stamp IS NOT NULL AND deciviews_a IS NOT NULL")
        .groupBy("station", utc_day("time_stamp"))
        .agg(
            F.expr("avg(deciviews_a) AS haze"),
            F.expr("min(visual_range_a) AS visual_range"),
        )
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY station ORDER BY haze) AS place",
            "count(*) OVER (PARTITION BY station) AS days",
        )
    )
    return daily_haze.groupBy("station").agg(
        F.expr("count(*) AS day_count"),
        F.expr("avg(haze) AS mean_deciviews"),
        F.expr("avg(if(place <= ceil(days / 5), haze, NULL)) AS clearest_deciviews"),
        F.expr(
            "avg(if(place > days - ceil(days / 5), haze, NULL)) AS haziest_deciviews"
        ),
        F.expr("min(visual_range) AS min_visual_range"),
    )


def _compute_rolling_by_block(samples: DataFrame) -> DataFrame:
    # Aggregate equal timestamps with a window to reuse the sort needed for the running totals.
    timestamp_window = _intraday_window().rangeBetween(
        Window.currentRow, Window.currentRow
    )
    timestamp_stats = (
        _partition_into_blocks(samples, _BLOCK_DAYS)
        .select(
            "*",
            *(
                F.expr(sql).over(timestamp_window).alias(name)
                for name, sql in _TIMESTAMP_AGGREGATES.items()
            ),
            F.lag("time_of_day").over(_intraday_window()).alias("previous"),
        )
        .filter("previous IS DISTINCT FROM time_of_day")
    )
    return _compute_trailing_stats(timestamp_stats, _BLOCK_DAYS)


def _compute_rolling_by_day(samples: DataFrame) -> DataFrame:
    timestamp_stats = samples.groupBy("station", "time_stamp").agg(
        *(F.expr(sql).alias(name) for name, sql in _TIMESTAMP_AGGREGATES.items())
    )
    return _compute_trailing_stats(_partition_into_blocks(timestamp_stats, 1), 1)


def _partition_into_blocks(df: DataFrame, block_days: int) -> DataFrame:
    """Repartition by station and ``block`` of days, including the preceding day in each block."""
    day = epoch_period("time_stamp", SECONDS_PER_DAY)
    blocks = F.sequence(F.floor(day / block_days), F.floor((day + 1) / block_days))
    return (
        df.withColumn("block", F.explode(blocks))
        # Rows widen and double after the shuffle, so AQE must not coalesce partitions by size.
        .repartition(get_task_count(df.sparkSession), "station", "block")
        .withColumn("day", day)
        .withColumn(
            "time_of_day", F.expr(f"pmod(unix_micros(time_stamp), {_MICROS_PER_DAY})")
        )
    )


def _compute_trailing_stats(timestamp_stats: DataFrame, block_days: int) -> DataFrame:
    """Compute rolling 24-hour stats from block-partitioned aggregates without another shuffle.

    Each window spans the start of the current day and the end of the previous one. A forward
    running total from midnight covers the first part. Each row is then copied to the same time on
    the next day, where a backward running total covers the second part. This runs in linear time.
    """
    forward_window = _intraday_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # On ties, original rows sort first to exclude copies that are exactly 24 hours old.
    backward_window = forward_window.orderBy(F.desc("time_of_day"), "age")

    def aggregate_previous_day(agg_function: str, column: str) -> Column:
        return F.expr(f"{agg_function}(if(age = 1, {column}, 0))").over(backward_window)

    return (
        timestamp_stats.select(
            "*",
            F.sum("samples").over(forward_window).alias("samples_today"),
            F.sum("total").over(forward_window).alias("total_today"),
            F.max("peak").over(forward_window).alias("peak_today"),
        )
        .withColumn("age", F.expr("explode(array(0, 1))"))
        .withColumn("day", F.expr("day + age"))
        .filter(f"floor(day / {block_days}) = block")
        .select(
            "*",
            (F.col("samples_today") + aggregate_previous_day("sum", "samples")).alias(
                "sample_count"
            ),
            (F.col("total_today") + aggregate_previous_day("sum", "total")).alias(
                "sum_pm25"
            ),
            F.greatest("peak_today", aggregate_previous_day("max", "peak")).alias(
                "max_pm25"
            ),
        )
        .filter("age = 0")
        .selectExpr(
            "station",
            f"timestamp_micros(day * {_MICROS_PER_DAY} + time_of_day) AS time_stamp",
            "sample_count",
            "sum_pm25 / sample_count AS mean_pm25",
            "max_pm25",
        )
    )


def _intraday_window() -> WindowSpec:
    return Window.partitionBy("station", "block", "day").orderBy("time_of_day")
