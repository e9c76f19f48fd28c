"""Replay stored tables through a streaming job to backfill or rebuild its output."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from motevault.sources.storage import Location

NUM_DELIVERIES = 3


def assign_deliveries_by_hash(
    df: DataFrame, *keys: str, count: int = NUM_DELIVERIES
) -> DataFrame:
    """Add a ``delivery`` number by hashing ``keys``, so that many rows arrive out of order."""
    return df.withColumn("delivery", F.pmod(F.xxhash64(*keys), F.lit(count)))


def assign_deliveries_by_range(
    df: DataFrame, column: str, count: int = NUM_DELIVERIES
) -> DataFrame:
    """Add a ``delivery`` number that buckets the rows into ascending ranges of ``column``."""
    quantiles = [index / count for index in range(1, count)]
    bounds = df.select(F.percentile_approx(column, quantiles)).first()[0] or []
    above_bound_flags = ((F.col(column) > bound).cast("int") for bound in bounds)
    return df.withColumn("delivery", sum(above_bound_flags, F.lit(0)))


def replay(
    inputs: Mapping[str, DataFrame],
    start_query: Callable[[], StreamingQuery],
    count: int = NUM_DELIVERIES,
) -> None:
    """Move the deliveries into the landing directories in order, running the job after each.

    ``inputs`` maps each landing directory to a DataFrame with a ``delivery`` column. Each DataFrame
    is written once to a sibling staging directory, then moved in one partition at a time. The job
    stops between deliveries and resumes from its checkpoint.
    """
    dir_pairs = []
    for landing_path, df in inputs.items():
        landing_dir, staging_dir = (
            Location(df.sparkSession, path)
            for path in (landing_path, f"{landing_path}-due")
        )
        df.write.partitionBy("delivery").parquet(staging_dir.path)
        landing_dir.make_folder()
        dir_pairs.append((staging_dir, landing_dir))

    for delivery_id in range(count):
        for staging_dir, landing_dir in dir_pairs:
            partition = staging_dir / f"delivery={delivery_id}"
            if partition.exists():
                partition.move_to(landing_dir / f"delivery-{delivery_id}")
        start_query().awaitTermination()
