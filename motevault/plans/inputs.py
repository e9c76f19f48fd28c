"""Input table loading and default parameters shared by all plans."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from motevault.functions.clock import utc_midnight
from motevault.operators.averages import hourly_pm25
from motevault.operators.inventory import build_inventory
from motevault.operators.registry import read_deployments
from motevault.operators.spatial import get_station_positions
from motevault.schema import INPUT_TABLES
from motevault.scratch import get_scratch_path
from motevault.session import configure
from motevault.sources.tables import read_or_empty

RUN_DATE = date(2025, 10, 15)
KEY_PREFIX = "air-quality"
BUCKET_BASE = f"https://archive.example/{KEY_PREFIX}"

# Default date for range queries. Models train on earlier days and predict from this date onward.
STUDY_DAY = date(2025, 10, 7)
STUDY_START = utc_midnight(STUDY_DAY)
STUDY_END = utc_midnight(date(2025, 10, 8))


class Inputs:
    """Loader for the ``<folder>/<name>.parquet`` tables and commonly used derived DataFrames."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = configure(spark)
        self._folder = folder

    def table(self, name: str) -> DataFrame:
        """Read one of `motevault.schema.INPUT_TABLES` with its declared schema."""
        return self._spark.read.schema(INPUT_TABLES[name]).parquet(
            f"{self._folder}/{name}.parquet"
        )

    def optional_table(self, name: str) -> DataFrame:
        """Like `table`, but return an empty DataFrame if the table does not exist."""
        return read_or_empty(
            self._spark, f"{self._folder}/{name}.parquet", INPUT_TABLES[name]
        )

    def readings(self) -> DataFrame:
        return self.table("readings")

    def deployments(self) -> DataFrame:
        return read_deployments(self.table("registry_pages"))

    def inventory(self) -> DataFrame:
        return build_inventory(self.table("archive_objects"))

    def positions(self) -> DataFrame:
        return get_station_positions(self.table("station_meta"))

    def hourly_pm25(self) -> DataFrame:
        return hourly_pm25(self.readings())


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if provided, otherwise a new path in shared scratch space."""
    return output or get_scratch_path(spark, "output")
