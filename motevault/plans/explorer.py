"""Explorer queries over the readings, computed for all stations or requests in a single batch."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motevault.jobs.migration import explore_files
from motevault.jobs.publishing import export_table
from motevault.jobs.serving import serve_loads
from motevault.operators import explorer, selections
from motevault.operators.inventory import data_objects
from motevault.operators.manifest import build_manifest, extract_manifest_inventory
from motevault.operators.registry import read_deployments
from motevault.plans.inputs import (
    BUCKET_BASE,
    KEY_PREFIX,
    STUDY_END,
    STUDY_START,
    Inputs,
    resolve_output_folder,
)
from motevault.schema import DOTTED_MEASURES, INPUT_TABLES, READING_KEYS, STATION_DAY
from motevault.sources.daily_files import (
    DAILY_KEY_FORMAT,
    copy_daily_files,
    write_daily_files,
)
from motevault.sources.manifest import read_manifest, write_manifest
from motevault.sources.tables import empty_table


def explore_recent_readings(
    spark: SparkSession,
    tables: str,
    station: str | None = None,
    start: date | None = None,
    end: date | None = None,
    manifest: str | None = None,
) -> DataFrame:
    """Return each station's readings for its last seven archived days, ordered by time.

    Optionally filter by station and date range. If a ``manifest`` path is given, the inventory is
    read from it instead of the object listing.
    """
    inputs = Inputs(spark, tables)
    if manifest is None:
        inventory = inputs.inventory()
    else:
        inventory = extract_manifest_inventory(read_manifest(spark, manifest).stations)
    return explorer.explore(inputs.readings(), inventory, station, start, end)


def explore_legacy_readings(
    spark: SparkSession,
    tables: str,
    station: str | None = None,
    start: date | None = None,
    end: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return the explorer view for legacy files with schema drift, aligning columns by name.

    Unreadable files in the selection are listed in a warning, or in an error if ``strict`` is set.
    """
    files = Inputs(spark, tables).table("legacy_files")
    return explore_files(files, station, start, end, strict=strict)


def publish_daily_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish one file per station-day under the object key that browser clients expect."""
    root = f"{resolve_output_folder(spark, output)}/public"
    return write_daily_files(Inputs(spark, tables).readings(), root)


def serve_published_archive(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish daily files and a manifest, then serve all requests and default views from them.

    Legacy files that follow the object key convention are copied. Other station-days are written
    from the readings with dotted column names. Returns the status and counts for each load.
    """
    inputs = Inputs(spark, tables)
    output = resolve_output_folder(spark, output)
    root = f"{output}/{KEY_PREFIX}"
    manifest_path = f"{output}/manifest.json"
    legacy_files = data_objects(inputs.table("legacy_files"))
    expected_key = F.format_string(
        f"{KEY_PREFIX}/{DAILY_KEY_FORMAT}", "station", F.col("date").cast("string")
    )
    copied_days = copy_daily_files(
        legacy_files.filter(F.col("object_key") == expected_key), root
    )
    remaining_readings = inputs.readings().join(copied_days, STATION_DAY, "left_anti")
    write_daily_files(remaining_readings, root, DOTTED_MEASURES)

    empty_pages, empty_metadata = (
        empty_table(spark, INPUT_TABLES[name])
        for name in ("registry_pages", "station_meta")
    )
    stations = build_manifest(
        read_deployments(empty_pages), inputs.inventory(), empty_metadata
    )
    write_manifest(stations, manifest_path, root)
    return serve_loads(
        manifest_path, inputs.table("explorer_requests"), f"{output}/served"
    ).loads


def station_time_range(
    spark: SparkSession,
    tables: str,
    station: str = "testyard",
    start: datetime = STUDY_START,
    end: datetime = STUDY_END,
) -> DataFrame:
    """Return one station's readings from ``start`` (inclusive) to ``end`` (exclusive)."""
    return explorer.filter_time_range(
        Inputs(spark, tables).readings(), station, start, end
    )


def variable_series(spark: SparkSession, tables: str) -> DataFrame:
    """Unpivot the readings into labelled series, one per station and charted variable."""
    inputs = Inputs(spark, tables)
    return explorer.build_variable_series(
        inputs.readings(), inputs.table("variable_catalog")
    )


def export_readings_table(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Export all readings as CSV, using the explorer table's display formatting."""
    readings = Inputs(spark, tables).readings()
    return export_table(readings, f"{resolve_output_folder(spark, output)}/report")


def explore_selections(spark: SparkSession, tables: str) -> DataFrame:
    """Return the chart points for each request."""
    inputs = Inputs(spark, tables)
    return selections.build_chart_points(_load_selections(inputs), inputs.readings())


def select_files(
    spark: SparkSession, tables: str, bucket_base: str = BUCKET_BASE
) -> DataFrame:
    """Resolve each request to the URLs of the daily files it needs."""
    return selections.select_files(_load_selections(Inputs(spark, tables)), bucket_base)


def selection_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return the file count, row count and date range for each request."""
    inputs = Inputs(spark, tables)
    return selections.summarize_selections(_load_selections(inputs), inputs.readings())


def chart_downsample(spark: SparkSession, tables: str) -> DataFrame:
    """Downsample each requested series to at most 100 buckets, preserving peaks and gaps."""
    inputs = Inputs(spark, tables)
    return selections.downsample_charts(_load_selections(inputs), inputs.readings())


def search_selections(spark: SparkSession, tables: str) -> DataFrame:
    """Filter each request's selected readings by its search text."""
    inputs = Inputs(spark, tables)
    matches = selections.search_rows(_load_selections(inputs), inputs.readings())
    return matches.selectExpr("request_id", *READING_KEYS, "pm2_5_atm_a AS pm25_a")


def page_selections(spark: SparkSession, tables: str) -> DataFrame:
    """Sort each request's readings as specified and return the requested 50-row page."""
    inputs = Inputs(spark, tables)
    return selections.paginate_rows(_load_selections(inputs), inputs.readings())


def _load_selections(inputs: Inputs) -> DataFrame:
    return selections.resolve_requests(
        inputs.table("explorer_requests"), inputs.inventory()
    )
