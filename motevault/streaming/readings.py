"""Live tables maintained from a stream of readings.

The state store holds each key's running aggregate, partially aggregated before the shuffle, and
each micro-batch upserts the new totals for the keys it changed. Totals are overwritten rather than
incremented, so reprocessing a batch is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from motevault.functions.clock import SECONDS_PER_DAY, epoch_period, utc_hour
from motevault.functions.measures import round_for_comparison
from motevault.operators.air_quality import UNHEALTHY_PM25
from motevault.operators.averages import STATION_HOUR, extract_pm25_samples
from motevault.schema import READINGS_SCHEMA
from motevault.scratch import materialize
from motevault.sources.versioned import KeyedTable
from motevault.streaming.arrivals import ArrivalStore
from motevault.streaming.runner import StreamRunner

# The gap that ends a smoke episode, and the distinct timestamps an episode needs to raise an alert.
EPISODE_GAP_MINUTES = 90
MIN_ALERT_TIMESTAMPS = 3

_EPISODE_GAP_INTERVAL = f"INTERVAL {EPISODE_GAP_MINUTES} MINUTES"
_STATION_TIME_KEYS = ["station", "time_stamp"]
_EXCEEDANCE_SCHEMA = "station string, time_stamp timestamp, pm25 double"
_HOURLY_SCHEMA = (
    "station string, hour_start timestamp, sample_count bigint, mean_pm25 double, "
    "min_pm25 double, max_pm25 double"
)
_LATEST_SCHEMA = "station string, sensor string, time_stamp timestamp, pm25 double, sample_count bigint"
_EPISODE_SCHEMA = "station string, first_time timestamp, last_time timestamp, time_count bigint, peak_pm25 double"


class HourlyPm25:
    """PM2.5 aggregates per station and hour. A late row updates the hour it belongs to."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, _HOURLY_SCHEMA, STATION_HOUR)

    def follow(self, runner: StreamRunner, landing_path: str) -> StreamingQuery:
        hourly_df = (
            extract_pm25_samples(runner.follow(landing_path, READINGS_SCHEMA))
            .groupBy(*STATION_HOUR)
            .agg(
                F.expr("count(*) AS sample_count"),
                F.expr("avg(pm25) AS mean_pm25"),
                F.expr("min(pm25) AS min_pm25"),
                F.expr("max(pm25) AS max_pm25"),
            )
        )
        return runner.for_each_batch(
            hourly_df, lambda updates_df, _: self._table.upsert(updates_df)
        )

    def read(self) -> DataFrame:
        return self._table.read()


class LatestConditions:
    """The latest PM2.5 sample per station, by event time rather than arrival time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, _LATEST_SCHEMA, ["station"])

    def follow(self, runner: StreamRunner, landing_path: str) -> StreamingQuery:
        latest_df = (
            extract_pm25_samples(runner.follow(landing_path, READINGS_SCHEMA))
            .groupBy("station")
            .agg(
                F.expr("max(struct(time_stamp, sensor, pm25)) AS newest"),
                F.expr("count(*) AS sample_count"),
            )
            .select("station", "newest.*", "sample_count")
        )
        return runner.for_each_batch(
            latest_df, lambda updates_df, _: self._table.upsert(updates_df)
        )

    def read(self) -> DataFrame:
        """Return all stations, flagged ``silent`` if over a day behind the latest sample overall."""
        latest_df = self._table.read()
        latest_micros = latest_df.selectExpr("max(unix_micros(time_stamp))").scalar()
        lag_micros = latest_micros - F.unix_micros("time_stamp")
        return latest_df.withColumn("silent", lag_micros > SECONDS_PER_DAY * 1_000_000)


class SmokeAlerts:
    """One alert per episode of unhealthy PM2.5 at a station.

    This job does not use Spark's state store. It persists exceedance timestamps by day to
    deduplicate them, and stores all episodes, including those too short for an alert. Each batch is
    merged only with overlapping or adjacent episodes, so a late sample can extend one or merge two.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._moments = ArrivalStore(spark, f"{path}/high_moments", _EXCEEDANCE_SCHEMA)
        self._spells = KeyedTable(
            spark, f"{path}/spells", _EPISODE_SCHEMA, ["station", "first_time"]
        )

    def follow(self, runner: StreamRunner, landing_path: str) -> StreamingQuery:
        samples_df = extract_pm25_samples(runner.follow(landing_path, READINGS_SCHEMA))
        # The unrounded comparison short-circuits, so most rows skip the rounding.
        exceedances_df = samples_df.filter(
            (F.col("pm25") > UNHEALTHY_PM25)
            & (round_for_comparison("pm25") > UNHEALTHY_PM25)
        )
        return runner.for_each_batch(
            exceedances_df.select(*_STATION_TIME_KEYS, "pm25"), self._revise
        )

    def read(self) -> DataFrame:
        return self._spells.read().filter(f"time_count >= {MIN_ALERT_TIMESTAMPS}")

    def _revise(self, batch_df: DataFrame, batch_id: int) -> None:
        load_id = f"batch-{batch_id}"
        if self._spells.has_load(load_id):
            return
        hourly_df = materialize(self._high_hours(batch_df, batch_id))
        is_adjacent = F.expr(
            f"spell.station = hours.station AND hours.first_time < spell.last_time + {_EPISODE_GAP_INTERVAL} "
            f"AND spell.first_time < hours.last_time + {_EPISODE_GAP_INTERVAL}"
        )
        existing_df = self._spells.read(hourly_df.select("station")).alias("spell")
        adjacent_df = materialize(
            existing_df.join(hourly_df.alias("hours"), is_adjacent, "left_semi")
        )
        merged_df = materialize(_merge_episodes(adjacent_df.unionByName(hourly_df)))
        superseded_df = adjacent_df.join(merged_df, self._spells.keys, "left_anti")
        self._spells.upsert(merged_df, remove=superseded_df, load=load_id)

    def _high_hours(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Aggregate the batch into one episode per station-hour, counting only new timestamps."""
        exceedances_df = batch_df.groupBy(*_STATION_TIME_KEYS).agg(
            F.expr("max(pm25) AS pm25")
        )
        with_day_df = exceedances_df.withColumn(
            "day", epoch_period("time_stamp", SECONDS_PER_DAY)
        )
        arrivals_df = self._moments.of_days(self._moments.file(with_day_df, batch_id))
        return (
            arrivals_df.groupBy(*_STATION_TIME_KEYS)
            .agg(
                F.expr("max(pm25) AS pm25"),
                F.expr(f"bool_or(batch = {batch_id}) AS arrived"),
                F.expr(f"min(batch) = {batch_id} AS is_new"),
            )
            .filter("arrived")
            .groupBy("station", utc_hour("time_stamp").alias("hour_start"))
            .agg(
                F.expr("min(time_stamp) AS first_time"),
                F.expr("max(time_stamp) AS last_time"),
                F.expr("count_if(is_new) AS time_count"),
                F.expr("max(pm25) AS peak_pm25"),
            )
            .drop("hour_start")
        )


def _merge_episodes(episodes_df: DataFrame) -> DataFrame:
    """Merge each station's episodes that overlap or are less than `EPISODE_GAP_MINUTES` apart."""
    window_prefix = (
        "PARTITION BY station ORDER BY first_time ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    previous_end_sql = f"max(last_time) OVER ({window_prefix} 1 PRECEDING)"
    return (
        episodes_df.selectExpr(
            "*",
            f"first_time >= {previous_end_sql} + {_EPISODE_GAP_INTERVAL} AS after_pause",
        )
        .selectExpr(
            "*",
            "count_if(after_pause) OVER (PARTITION BY station ORDER BY first_time) AS spell",
        )
        .groupBy("station", "spell")
        .agg(
            F.expr("min(first_time) AS first_time"),
            F.expr("max(last_time) AS last_time"),
            F.expr("sum(time_count) AS time_count"),
            F.expr("max(peak_pm25) AS peak_pm25"),
        )
        .drop("spell")
    )
