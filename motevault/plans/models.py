"""Plans that fit a model on the input tables and apply it in the same run."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from motevault.functions.clock import utc_midnight
from motevault.models import (
    anomalies,
    calibration,
    channel_fit,
    faults,
    forecast,
    kriging,
    profiles,
)
from motevault.plans.inputs import STUDY_DAY, Inputs
from motevault.scratch import materialize


def robust_channel_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a robust linear regression of channel B on channel A for each sensor."""
    return channel_fit.fit_channels(Inputs(spark, tables).readings())


def learn_pm25_calibration(
    spark: SparkSession, tables: str, cutoff: date = STUDY_DAY
) -> DataFrame:
    """Fit a PM2.5 calibration at sites with reference monitors and apply it to all stations."""
    inputs = Inputs(spark, tables)
    return calibration.calibrate_pm25(
        inputs.readings(), inputs.table("monitor_hours"), utc_midnight(cutoff)
    )


def forecast_pm25(
    spark: SparkSession, tables: str, cutoff: date = STUDY_DAY
) -> DataFrame:
    """Forecast each station's hourly PM2.5 six hours ahead."""
    return forecast.forecast_pm25(
        Inputs(spark, tables).hourly_pm25(), utc_midnight(cutoff)
    )


def classify_sensor_faults(
    spark: SparkSession, tables: str, cutoff: date = STUDY_DAY
) -> DataFrame:
    """Classify stuck, dead, noisy and drifting channels, training on technicians' labels."""
    inputs = Inputs(spark, tables)
    return faults.classify_faults(
        inputs.readings(), inputs.table("field_checks"), cutoff
    )


def cluster_station_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Group stations into four clusters by the shape of their diurnal PM2.5 profile."""
    return profiles.cluster_profiles(Inputs(spark, tables).hourly_pm25())


def score_reading_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a multivariate anomaly score for each reading."""
    readings = Inputs(spark, tables).readings()
    return anomalies.score_readings(readings, anomalies.fit_reading_model(readings))


def kriged_pm25_surface(spark: SparkSession, tables: str) -> DataFrame:
    """Interpolate hourly PM2.5 by kriging with an elevation trend, including a 90% interval."""
    inputs = Inputs(spark, tables)
    positions = materialize(inputs.positions())
    cell_levels = materialize(
        kriging.compute_cell_levels(inputs.hourly_pm25(), positions)
    )
    terrain = materialize(
        kriging.build_terrain_grid(positions, inputs.optional_table("terrain_cells"))
    )
    return kriging.krige(cell_levels, terrain, kriging.fit_spatial_model(cell_levels))
