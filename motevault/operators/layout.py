"""Query plan optimizations that do not affect results."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motevault.schema import STATION_DAY


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small but compute-heavy scan across all cores.

    A scan that already has enough partitions is returned unchanged, so large inputs are not
    shuffled. Call this directly on a scan: getting a longer plan's partition count executes it.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > parallelism:
        return df
    return df.repartition(parallelism, *keys)


def with_non_inlined_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated only once per row.

    The optimizer inlines a regular column's expression into every filter that references it, but
    does not inline generator output.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def join_on_station_day(
    readings: DataFrame, station_days: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on station and date, enabling dynamic partition pruning of the archive scan.

    Pruning filters on each join key separately, so a hash of the pair is added as an extra key.
    Spark only considers pruning if the other side is filtered, hence the no-op date predicate.
    """
    composite_key = F.xxhash64(*STATION_DAY)
    keyed_days = station_days.filter(f"date >= DATE '{date.min}'").withColumn(
        "_day", composite_key
    )
    return (
        readings.withColumn("_day", composite_key)
        .join(keyed_days, [*STATION_DAY, "_day"], how)
        .drop("_day")
    )
