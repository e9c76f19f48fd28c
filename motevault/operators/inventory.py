"""Inventory of an archive's station-day partitions, derived from its object keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motevault.functions.parsing import parse_iso_date
from motevault.operators.layout import with_non_inlined_column
from motevault.schema import STATION_DAY

# Number of most recent archived days that the explorer shows when a station is opened.
RECENT_DAYS = 7

# Matches the station and date partition directories in an object key.
_PARTITION_PATH_PATTERN = r"station=([^/]+)/date=([0-9]{4}-[0-9]{2}-[0-9]{2})/"


def parse_object_keys(objects: DataFrame) -> DataFrame:
    """Parse ``station`` and ``date`` from ``object_key``; ``date`` is null for non-data objects.

    A data object is a Parquet file under a station partition and a valid date partition. The
    partition path may appear anywhere in the key.
    """
    partition_date = parse_iso_date(
        F.regexp_extract("object_key", _PARTITION_PATH_PATTERN, 2)
    )
    with_date = with_non_inlined_column(
        objects,
        "date",
        F.when(F.col("object_key").endswith(".parquet"), partition_date),
    )
    return with_date.withColumn(
        "station", F.regexp_extract("object_key", _PARTITION_PATH_PATTERN, 1)
    )


def data_objects(objects: DataFrame) -> DataFrame:
    """Return the objects that contain readings, with their ``station`` and ``date``."""
    return parse_object_keys(objects).filter("date IS NOT NULL")


def build_inventory(objects: DataFrame) -> DataFrame:
    """Return the distinct ``station`` and ``date`` pairs with data objects in a storage listing."""
    return data_objects(objects).select(*STATION_DAY).distinct()


def merge_inventory(inventory: DataFrame, new_days: DataFrame) -> DataFrame:
    """Merge station-days into an inventory without listing the storage again."""
    return (
        inventory.select(*STATION_DAY).union(new_days.select(*STATION_DAY)).distinct()
    )


def group_dates_by_station(inventory: DataFrame) -> DataFrame:
    """Collect each station's ``dates`` into an ascending array, bounded at one entry per day."""
    return inventory.groupBy("station").agg(
        F.expr("sort_array(collect_set(date)) AS dates")
    )


def get_recent_date_range(
    dates_col: str = "dates", days: int = RECENT_DAYS
) -> tuple[Column, Column]:
    """Return the bounds of the last ``days`` entries in an ascending array, or nulls if empty."""
    return (
        F.expr(f"get({dates_col}, greatest(size({dates_col}) - {days}, 0))"),
        F.expr(f"get({dates_col}, size({dates_col}) - 1)"),
    )


def diff_inventories(before: DataFrame, after: DataFrame) -> DataFrame:
    """Summarize the dates added since ``before`` for each station in ``after``."""
    existing_days = before.selectExpr(*STATION_DAY, "date AS old_date")
    return (
        after.join(existing_days, STATION_DAY, "left")
        .groupBy("station")
        .agg(
            F.expr("sort_array(collect_set(date)) AS dates"),
            F.expr(
                "sort_array(collect_set(if(old_date IS NULL, date, NULL))) AS new_dates"
            ),
            F.expr("max(old_date) AS last_old_date"),
        )
        .selectExpr(
            "station",
            "dates",
            "new_dates",
            "bigint(size(filter(new_dates, day -> day < last_old_date))) AS backfilled_days",
            """CASE
                WHEN last_old_date IS NULL THEN 'added'
                WHEN size(new_dates) > 0 THEN 'extended'
                ELSE 'unchanged'
            END AS change_kind""",
        )
    )
