"""Input history for streaming jobs, partitioned so each micro-batch scans only a small part."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from motevault.sources.storage import Location
from motevault.sources.tables import empty_table, replace_partitions


class ArrivalStore:
    """Input rows partitioned as ``day=<number>/batch=<id>``, so a late row touches only its day."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._path = path
        self._schema = f"{schema}, day bigint, batch bigint"

    def file(self, df: DataFrame, batch_id: int) -> list[int]:
        """Write a batch, overwriting any earlier attempt, and return its distinct days."""
        observation = Observation()
        batch_df = df.withColumn("batch", F.lit(batch_id)).hint("rebalance", "day")
        days_metric = F.expr("concat_ws(' ', collect_set(day)) AS days")
        replace_partitions(
            batch_df.observe(observation, days_metric), self._path, "day", "batch"
        )
        return list(map(int, observation.get["days"].split()))

    def of_days(self, days: Sequence[int]) -> DataFrame:
        """Read all batches for the given days, without listing or scanning other partitions."""
        partitions = (Location(self._spark, f"{self._path}/day={day}") for day in days)
        paths = [partition.path for partition in partitions if partition.exists()]
        if not paths:
            return empty_table(self._spark, self._schema)
        return (
            self._spark.read.schema(self._schema)
            .option("basePath", self._path)
            .parquet(*paths)
        )
