"""Small tables that are updated incrementally, without reprocessing earlier loads.

Tables that accumulate row counts identify each load by an ID and skip loads already applied.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motevault.functions.clock import utc_day
from motevault.operators.averages import extract_pm25_samples
from motevault.operators.inventory import build_inventory, diff_inventories
from motevault.operators.manifest import filter_station_records
from motevault.schema import INVENTORY, STATION_DAY
from motevault.scratch import materialize
from motevault.sources.tables import append_new, read_or_empty
from motevault.sources.versioned import KeyedTable

_POSITION_SCHEMA = "struct<lat double, lon double>"
_DIRECTORY_SCHEMA = (
    "station string, "
    "record struct<ord bigint, name string, lat double, lon double, elevation double>, "
    f"record_count bigint, least_position {_POSITION_SCHEMA}, greatest_position {_POSITION_SCHEMA}"
)
_DAILY_SUMMARY_SCHEMA = (
    "station string, sample_day date, sample_count bigint, sum_pm25 double, min_pm25 double, "
    "max_pm25 double, first_load string, last_load string"
)


def refresh_inventory(objects: DataFrame, path: str) -> DataFrame:
    """Append the station-days of new objects to the stored inventory and return the diff."""
    spark = objects.sparkSession
    previous_inventory = read_or_empty(spark, path, INVENTORY)
    append_new(build_inventory(objects), path, STATION_DAY)
    return diff_inventories(previous_inventory, read_or_empty(spark, path, INVENTORY))


class StationDirectory:
    """A table of the current name and position of every station."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, _DIRECTORY_SCHEMA, ["station"])

    def apply(self, station_meta: DataFrame, load_id: str) -> None:
        """Upsert a metadata load, keeping each station's full record with the highest ``ord``."""
        if self._table.has_load(load_id):
            return
        position_expr = (
            "if(lat IS NOT NULL AND lon IS NOT NULL, struct(lat, lon), NULL)"
        )
        incoming = filter_station_records(station_meta).selectExpr(
            "station",
            "struct(ord, name, lat, lon, elevation) AS record",
            "1L AS record_count",
            f"{position_expr} AS least_position",
            f"{position_expr} AS greatest_position",
        )
        existing = self._table.read(incoming.select("station"))
        grouped = existing.unionByName(incoming).groupBy("station")
        self._table.upsert(
            grouped.agg(
                F.max("record").alias("record"),
                F.sum("record_count").alias("record_count"),
                F.min("least_position").alias("least_position"),
                F.max("greatest_position").alias("greatest_position"),
            ),
            load=load_id,
        )

    def read(self) -> DataFrame:
        """Return each station's latest record, its record count and whether it ever ``moved``."""
        return self._table.read().selectExpr(
            "station",
            "record.*",
            "record_count",
            "NOT least_position <=> greatest_position AS moved",
        )


class DailySummary:
    """PM2.5 aggregates per station and UTC day, which late-arriving samples may update."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(
            spark, path, _DAILY_SUMMARY_SCHEMA, ["station", "sample_day"]
        )

    def apply(self, readings: DataFrame, load_id: str) -> None:
        """Merge a load of readings into the daily aggregates by event date."""
        if self._table.has_load(load_id):
            return
        incoming = materialize(
            extract_pm25_samples(readings)
            .groupBy("station", utc_day("time_stamp").alias("sample_day"))
            .agg(
                F.expr("count(*) AS sample_count"),
                F.expr("sum(pm25) AS sum_pm25"),
                F.expr("min(pm25) AS min_pm25"),
                F.expr("max(pm25) AS max_pm25"),
                F.lit(load_id).alias("load"),
            )
        )
        keys = self._table.keys
        existing = self._table.read(incoming.select(*keys))
        joined = incoming.alias("new").join(existing.alias("old"), keys, "left")
        merged = joined.selectExpr(
            *keys,
            "new.sample_count + coalesce(old.sample_count, 0) AS sample_count",
            "new.sum_pm25 + coalesce(old.sum_pm25, 0) AS sum_pm25",
            "least(new.min_pm25, old.min_pm25) AS min_pm25",
            "greatest(new.max_pm25, old.max_pm25) AS max_pm25",
            "coalesce(old.first_load, new.load) AS first_load",
            "new.load AS last_load",
        )
        self._table.upsert(merged, load=load_id)

    def read(self) -> DataFrame:
        """Return the daily aggregates with the IDs of their first and last contributing loads."""
        return self._table.read().selectExpr(
            *self._table.keys,
            "sample_count",
            "sum_pm25 / sample_count AS mean_pm25",
            "min_pm25",
            "max_pm25",
            "first_load",
            "last_load",
        )

    def effect_of(self, latest_load_id: str) -> DataFrame:
        """Return the daily aggregates with the latest load's ``merge_action`` for each row."""
        action = (
            F.when(F.col("first_load") == latest_load_id, "inserted")
            .when(F.col("last_load") == latest_load_id, "updated")
            .otherwise("kept")
        )
        return (
            self.read()
            .withColumn("merge_action", action)
            .drop("first_load", "last_load")
        )
