"""Join a stream of sensor samples with a stream of hourly reference values.

Either side can arrive arbitrarily late, so no rows can ever be evicted. A stream-stream join would
keep the whole archive in the state store. Instead, each micro-batch is persisted as Parquet and
its new rows are joined with the other side's rows from the same day partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from motevault.functions.clock import HOURS_PER_DAY, epoch_hour
from motevault.operators.averages import filter_valid_references, extract_pm25_samples
from motevault.schema import MONITOR_HOURS, READINGS_SCHEMA
from motevault.sources.tables import read_or_empty, replace_partitions
from motevault.streaming.arrivals import ArrivalStore
from motevault.streaming.runner import StreamRunner

_PAIRS_SCHEMA = (
    "station string, sensor string, time_stamp timestamp, pm25 double, hour_start timestamp, "
    "reference_pm25 double"
)
_ARRIVALS_SCHEMA = f"{_PAIRS_SCHEMA}, hour bigint, side string"
_JOIN_KEYS = ["station", "hour"]
_COLUMNS_BY_SIDE = {
    "sample": ["sensor", "time_stamp", "pm25"],
    "monitor": ["hour_start", "reference_pm25"],
}


class MonitorPairs:
    """Samples joined to every reference value of the same station whose hour contains them."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._arrivals = ArrivalStore(spark, f"{path}/arrivals", _ARRIVALS_SCHEMA)
        self._pairs = f"{path}/pairs"

    def follow(
        self, runner: StreamRunner, readings_path: str, monitors_path: str
    ) -> StreamingQuery:
        """Append each batch's newly matched pairs; a retried batch overwrites its own partitions."""
        samples_df = extract_pm25_samples(
            runner.follow(readings_path, READINGS_SCHEMA)
        ).withColumn("hour", epoch_hour("time_stamp"))
        # A reference hour that does not start on the hour overlaps two hourly buckets.
        hour_end_sql = "hour_start + INTERVAL 1 HOUR - INTERVAL 1 MICROSECOND"
        monitors_df = filter_valid_references(
            runner.follow(monitors_path, MONITOR_HOURS)
        ).withColumn(
            "hour",
            F.explode(F.sequence(epoch_hour("hour_start"), epoch_hour(hour_end_sql))),
        )
        samples_df, monitors_df = (
            df.select(*_JOIN_KEYS, *_COLUMNS_BY_SIDE[side], F.lit(side).alias("side"))
            for side, df in (("sample", samples_df), ("monitor", monitors_df))
        )
        combined_df = samples_df.unionByName(monitors_df, allowMissingColumns=True)
        return runner.for_each_batch(combined_df, self._pair)

    def read(self) -> DataFrame:
        return read_or_empty(self._spark, self._pairs, _PAIRS_SCHEMA).drop("batch")

    def _pair(self, batch_df: DataFrame, batch_id: int) -> None:
        with_day_df = batch_df.withColumn(
            "day", F.expr(f"floor(hour / {HOURS_PER_DAY})")
        )
        arrivals_df = self._arrivals.of_days(self._arrivals.file(with_day_df, batch_id))

        def join_new_rows(
            side: str, other_side: str, other_batch_filter: str
        ) -> DataFrame:
            new_df = arrivals_df.filter(f"side = '{side}' AND batch = {batch_id}")
            other_df = arrivals_df.filter(
                f"side = '{other_side}' AND {other_batch_filter}"
            )
            return new_df.select(*_JOIN_KEYS, *_COLUMNS_BY_SIDE[side], "batch").join(
                other_df.select(*_JOIN_KEYS, *_COLUMNS_BY_SIDE[other_side]), _JOIN_KEYS
            )

        pairs_df = join_new_rows(
            "sample", "monitor", f"batch <= {batch_id}"
        ).unionByName(join_new_rows("monitor", "sample", f"batch < {batch_id}"))
        in_reference_hour = (
            "time_stamp >= hour_start AND time_stamp < hour_start + INTERVAL 1 HOUR"
        )
        replace_partitions(
            pairs_df.filter(in_reference_hour).drop("hour"), self._pairs, "batch"
        )
