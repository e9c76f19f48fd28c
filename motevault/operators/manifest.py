"""The station manifest, and the lists and map layers that the explorer derives from it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motevault.operators.inventory import group_dates_by_station, get_recent_date_range
from motevault.operators.ranking import first_per_key
from motevault.operators.registry import get_first_deployment

# Station display title in the explorer, and the suffix for stations without readings.
_TITLE = "concat(name, ' (', id, ')')"
_NO_DATA_SUFFIX = " — no data"


def filter_station_records(station_meta: DataFrame) -> DataFrame:
    """Keep metadata records with a station ID, renaming the coordinates to ``lat`` and ``lon``."""
    return station_meta.filter("station != ''").selectExpr(
        "station", "ord", "name", "latitude AS lat", "longitude AS lon", "elevation"
    )


def get_latest_metadata(station_meta: DataFrame) -> DataFrame:
    """Return the latest record for each station, without filling nulls from earlier records."""
    return first_per_key(
        filter_station_records(station_meta), ["station"], [F.desc("ord")]
    ).drop("ord")


def enrich_stations(stations: DataFrame, station_meta: DataFrame) -> DataFrame:
    """Add ``name``, ``lat``, ``lon`` and ``elevation``. A missing name falls back to the ID."""
    return stations.join(
        get_latest_metadata(station_meta), "station", "left"
    ).withColumn("name", F.expr("coalesce(nullif(name, ''), station)"))


def attach_dates(stations: DataFrame, inventory: DataFrame) -> DataFrame:
    """Add each station's archived ``dates``, including stations found only in the inventory."""
    return stations.join(
        group_dates_by_station(inventory), "station", "full"
    ).withColumn("dates", F.expr("coalesce(dates, array())"))


def build_manifest_stations(deployments: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return every registered or archived station with its ``deployment_date`` and ``dates``."""
    registered = get_first_deployment(deployments).select("station", "deployment_date")
    return attach_dates(registered, inventory)


def build_manifest(
    deployments: DataFrame, inventory: DataFrame, station_meta: DataFrame
) -> DataFrame:
    """Build the station manifest. Stations that appear only in the metadata are excluded."""
    return enrich_stations(
        build_manifest_stations(deployments, inventory), station_meta
    ).selectExpr(
        "station AS id", "name", "lat", "lon", "elevation", "deployment_date", "dates"
    )


def extract_manifest_inventory(manifest: DataFrame) -> DataFrame:
    """Explode a manifest into station-days, for clients without permission to list the storage."""
    return manifest.selectExpr("id AS station", "explode(dates) AS date")


def build_station_coverage(manifest: DataFrame) -> DataFrame:
    """Build the station picker entries: each station's label, date range and default start date."""
    default_start, last_date = get_recent_date_range()
    return manifest.select(
        "id",
        F.expr(
            f"concat({_TITLE}, if(size(dates) > 0, '', '{_NO_DATA_SUFFIX}')) AS label"
        ),
        F.expr("size(dates) > 0 AS has_data"),
        F.expr("bigint(size(dates)) AS day_count"),
        F.expr("get(dates, 0) AS first_date"),
        last_date.alias("last_date"),
        default_start.alias("default_start"),
    )


def build_map_markers(manifest: DataFrame) -> DataFrame:
    """Build map markers for stations with both coordinates. Coordinates are not validated."""
    return manifest.filter("lat IS NOT NULL AND lon IS NOT NULL").selectExpr(
        "id",
        "lat",
        "lon",
        f"{_TITLE} AS title",
        "bigint(size(dates)) AS day_count",
        "size(dates) = 0 AS no_data",
    )


def compute_network_bounds(manifest: DataFrame) -> DataFrame:
    """Return the bounding box of all markers, or an empty DataFrame if there are none."""
    return (
        build_map_markers(manifest)
        .selectExpr(
            "min(lat) AS min_lat",
            "max(lat) AS max_lat",
            "min(lon) AS min_lon",
            "max(lon) AS max_lon",
            "count(*) AS station_count",
        )
        .filter("station_count > 0")
    )


def select_default_station(manifest: DataFrame) -> DataFrame:
    """Select the explorer's default station: the first by ID, preferring stations with data."""
    start, end = get_recent_date_range()
    return (
        manifest.select(
            "id",
            F.expr("size(dates) > 0 AS has_data"),
            start.alias("start_date"),
            end.alias("end_date"),
        )
        .orderBy(F.desc("has_data"), "id")
        .limit(1)
    )
