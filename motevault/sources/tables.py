"""Helpers for plain Parquet tables, which are always read with an explicit schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from motevault.sources.storage import Location

# On a local file system Hadoop writes a checksum file next to every data file. That doubles the
# file count of a table with many small files, and Parquet pages already have their own checksums.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    null_struct = F.lit(None).cast(StructType.fromDDL(schema))
    return spark.range(1).select(null_struct.alias("row")).select("row.*").limit(0)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table, or return an empty DataFrame if it has not been written yet."""
    if not Location(spark, path).exists():
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path)


def append_new(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Append only the rows whose keys are not already in the table, so reruns are idempotent."""
    spark = df.sparkSession
    if Location(spark, path).exists():
        df = df.join(
            spark.read.schema(df.schema).parquet(path), list(keys), "left_anti"
        )
        if df.isEmpty():
            return
    df.write.mode("append").parquet(path)


def replace_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite the partitions present in ``df``, leaving all others unchanged.

    Files are written to a hidden staging directory and committed once all tasks have succeeded.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if Location(df.sparkSession, path).is_local():
        writer = writer.options(**_NO_CHECKSUM_OPTIONS)
    writer.partitionBy(*partition_by).parquet(path)


def write_daily_table(
    df: DataFrame, path: str, day_col: str, sort_cols: Sequence[str]
) -> DataFrame:
    """Overwrite the day partitions present in ``df`` and return the full stored table.

    Rebalancing splits large partitions across several files and coalesces small ones into a task.
    """
    replace_partitions(
        df.hint("rebalance", day_col).sortWithinPartitions(day_col, *sort_cols),
        path,
        day_col,
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).selectExpr(*df.columns)
