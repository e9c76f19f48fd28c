"""Plans for the station manifest, its explorer views and archive coverage audits."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from motevault.operators import audit, manifest
from motevault.plans.inputs import BUCKET_BASE, RUN_DATE, Inputs, resolve_output_folder
from motevault.sources.exports import read_metadata_or_empty
from motevault.sources.manifest import read_manifest, write_manifest


def publish_manifest(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the JSON manifest from the registry, object listing and metadata, and read it back."""
    inputs = Inputs(spark, tables)
    metadata = read_metadata_or_empty(spark, lambda: inputs.table("station_meta"))
    stations = manifest.build_manifest(
        inputs.deployments(), inputs.inventory(), metadata
    )
    path = f"{resolve_output_folder(spark, output)}/manifest.json"
    write_manifest(stations, path, BUCKET_BASE)
    return read_manifest(spark, path).stations


def station_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Return each station's label, date coverage and default date range."""
    return manifest.build_station_coverage(_build_manifest(spark, tables))


def map_markers(spark: SparkSession, tables: str) -> DataFrame:
    """Build a map marker for each station that has coordinates."""
    return manifest.build_map_markers(_build_manifest(spark, tables))


def network_bounds(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the bounding box of all map markers."""
    return manifest.compute_network_bounds(_build_manifest(spark, tables))


def default_station(spark: SparkSession, tables: str) -> DataFrame:
    """Select the explorer's default station and date range."""
    inputs = Inputs(spark, tables)
    stations = manifest.build_manifest_stations(
        inputs.deployments(), inputs.inventory()
    )
    return manifest.select_default_station(stations.withColumnRenamed("station", "id"))


def orphan_stations(spark: SparkSession, tables: str) -> DataFrame:
    """Find the stations that have archived data but no registry record."""
    inputs = Inputs(spark, tables)
    return audit.find_orphan_stations(
        inputs.table("archive_objects"), inputs.deployments()
    )


def archive_gap_runs(
    spark: SparkSession, tables: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find runs of consecutive days missing from the archive for each registered station."""
    inputs = Inputs(spark, tables)
    return audit.find_archive_gaps(inputs.deployments(), inputs.inventory(), run_date)


def network_daily_availability(
    spark: SparkSession, tables: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute daily archive completeness and timeliness across the network."""
    inputs = Inputs(spark, tables)
    return audit.compute_daily_availability(
        inputs.deployments(), inputs.table("archive_objects"), run_date
    )


def reconcile_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile the object listing with stored data to flag unlisted, empty or multi-file days."""
    inputs = Inputs(spark, tables)
    return audit.reconcile_station_days(
        inputs.table("archive_objects"), inputs.readings(), inputs.table("legacy_files")
    )


def shadowed_deployments(
    spark: SparkSession, tables: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report deployment days shadowed by an earlier registry record, and the resulting data gaps."""
    inputs = Inputs(spark, tables)
    return audit.shadowed_deployments(
        inputs.deployments(),
        inputs.inventory(),
        inputs.table("history_responses"),
        run_date,
    )


def attribute_readings_to_deployments(spark: SparkSession, tables: str) -> DataFrame:
    """Join readings to the deployment active on their date to detect sensor mismatches."""
    inputs = Inputs(spark, tables)
    return audit.attribute_readings(inputs.readings(), inputs.deployments())


def sensor_tenures(spark: SparkSession, tables: str) -> DataFrame:
    """Infer each sensor's date ranges at each station from the readings, with an end reason."""
    return audit.sensor_tenures(Inputs(spark, tables).readings())


def _build_manifest(spark: SparkSession, tables: str) -> DataFrame:
    inputs = Inputs(spark, tables)
    return manifest.build_manifest(
        inputs.deployments(), inputs.inventory(), inputs.table("station_meta")
    )
