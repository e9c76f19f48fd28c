"""Readers for JSON exports from the deployment registry and the station service."""

import logging
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motevault.operators.ranking import number_rows_by_range
from motevault.schema import STATION_META
from motevault.scratch import materialize
from motevault.sources.tables import empty_table

logger = logging.getLogger(__name__)

_STATION_LIST_SCHEMA = (
    "array<struct<station string, name string, latitude double, longitude double, "
    "elevation double>>"
)


def read_registry_export(spark: SparkSession, path: str) -> DataFrame:
    """Read registry pages, one per JSON file, and number them in file path order."""
    files = spark.read.text(path, wholetext=True).select(
        F.lit(path).alias("export"), "_metadata.file_path", "value"
    )
    numbered = number_rows_by_range(files, ["export"], ["file_path"])
    return numbered.selectExpr("row_no AS page_no", "value AS body")


def read_station_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the station service's JSON array as ``station_meta`` rows, with the index as ``ord``."""
    entries = F.from_json("value", _STATION_LIST_SCHEMA, {"mode": "FAILFAST"})
    return (
        spark.read.text(path, wholetext=True)
        .select(F.posexplode(entries).alias("ord", "entry"))
        .selectExpr("bigint(ord) AS ord", "entry.*")
    )


def read_metadata_or_empty(
    spark: SparkSession, read_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Load station metadata with ``read_fn``; on failure, log a warning and return an empty table.

    Names and coordinates are optional, so their absence must not block the manifest. The rows are
    materialized eagerly so that corrupt input cannot fail a required downstream step.
    """
    try:
        return materialize(read_fn())
    except (PySparkException, Py4JJavaError) as error:
        cause = error.java_exception if isinstance(error, Py4JJavaError) else error
        reason = str(cause).partition("\n")[0]
        logger.warning("Station metadata is unreadable and counts as empty: %s", reason)
        return empty_table(spark, STATION_META)
