"""Maintain the manifest's date lists from storage notifications instead of file listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from motevault.operators.inventory import data_objects, get_recent_date_range
from motevault.schema import ARCHIVE_OBJECTS
from motevault.sources.versioned import KeyedTable
from motevault.streaming.runner import StreamRunner

_COVERAGE_SCHEMA = (
    "station string, dates array<date>, object_count bigint, updated_at timestamp"
)


class StationCoverage:
    """Archived dates and the number of object notifications for each station."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, _COVERAGE_SCHEMA, ["station"])

    def follow(self, runner: StreamRunner, landing_path: str) -> StreamingQuery:
        """Start a query that upserts the stations affected by notifications in ``landing_path``."""
        coverage_df = (
            data_objects(runner.follow(landing_path, ARCHIVE_OBJECTS))
            .groupBy("station")
            .agg(
                F.expr("sort_array(collect_set(date)) AS dates"),
                F.expr("count(*) AS object_count"),
                F.expr("max(last_modified) AS updated_at"),
            )
        )
        return runner.for_each_batch(
            coverage_df, lambda updates_df, _: self._table.upsert(updates_df)
        )

    def read(self) -> DataFrame:
        default_start, last_date = get_recent_date_range()
        return self._table.read().select(
            "station",
            "dates",
            F.expr("bigint(size(dates)) AS day_count"),
            default_start.alias("default_start"),
            last_date.alias("last_date"),
            "object_count",
            "updated_at",
        )
