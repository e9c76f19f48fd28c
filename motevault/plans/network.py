"""Plans for cross-station comparisons and network-wide spatial analysis."""

from pyspark.sql import DataFrame, SparkSession

from motevault.operators import network
from motevault.operators.averages import aggregate_daily_pm25
from motevault.plans.inputs import Inputs


def worst_stations_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the ten stations with the highest PM2.5 on each day."""
    inputs = Inputs(spark, tables)
    return network.rank_worst_stations(
        aggregate_daily_pm25(inputs.hourly_pm25()), inputs.table("station_meta")
    )


def nearest_stations(spark: SparkSession, tables: str) -> DataFrame:
    """For each station with coordinates, find the three nearest neighbours with archived data."""
    inputs = Inputs(spark, tables)
    return network.nearest_stations(inputs.positions(), inputs.inventory())


def neighbour_check(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each station's hourly PM2.5 with its neighbours' to distinguish faults from smoke."""
    inputs = Inputs(spark, tables)
    return network.neighbour_check(inputs.hourly_pm25(), inputs.positions())


def pm25_grid_map(spark: SparkSession, tables: str) -> DataFrame:
    """Interpolate daily station PM2.5 onto a 0.1-degree grid."""
    inputs = Inputs(spark, tables)
    return network.interpolate_pm25_grid(
        aggregate_daily_pm25(inputs.hourly_pm25()), inputs.positions()
    )


def neighbour_lag_correlation(spark: SparkSession, tables: str) -> DataFrame:
    """Find the peak PM2.5 cross-correlation and its lag for each pair of neighbouring stations."""
    inputs = Inputs(spark, tables)
    return network.compute_lag_correlation(inputs.hourly_pm25(), inputs.positions())


def smoke_event_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster high-PM2.5 station-hours adjacent in space and time into regional smoke events."""
    inputs = Inputs(spark, tables)
    return network.cluster_smoke_events(inputs.hourly_pm25(), inputs.positions())


def calibration_chain(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each station's minimum hop count to a reference monitor in the neighbour graph."""
    inputs = Inputs(spark, tables)
    return network.calibration_chain(
        inputs.inventory(), inputs.positions(), inputs.table("monitor_hours")
    )
