"""Required and recommended Spark session configuration for the library."""

from collections.abc import Mapping

from pyspark import cloudpickle
from pyspark.sql import SparkSession

import motevault

# Maximum rank limit that Spark pushes down before the shuffle, in addition to applying it after.
WINDOW_GROUP_LIMIT_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"

_DEFAULTS = {
    # Display timestamps in UTC. Results do not depend on the session time zone.
    "spark.sql.session.timeZone": "UTC",
    # Spark's default, INT96, has no statistics, so timestamp filters cannot skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split join partitions skewed by high-volume stations, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM won't JIT-compile larger methods, which whole-stage codegen over 36 columns often emits.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Covers the first 100 pages of a paginated table.
    WINDOW_GROUP_LIMIT_KEY: "5000",
}

# By default Spark launches a task per station directory, which costs more than the listing itself.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Disable features for shared and interactive sessions that only slow down planning in batch jobs.
_STARTUP_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a configured session for an application that only runs this library."""
    builder = SparkSession.builder.appName(app_name)
    return configure(
        builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )


def configure(spark: SparkSession) -> SparkSession:
    """Configure an existing session for the library and return it.

    Functions that run in Python workers are pickled by value, so the package does not have to be
    installed on the executors.
    """
    set_defaults(
        spark, _DEFAULTS | {_LISTING_PARALLELISM_KEY: str(2 * get_task_count(spark))}
    )
    cloudpickle.register_pickle_by_value(motevault)
    return spark


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply ``settings`` without overriding values already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_advisory_partition_bytes(spark: SparkSession) -> int:
    """Return the advisory shuffle partition size in bytes."""
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for stages that are expensive relative to their input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)
