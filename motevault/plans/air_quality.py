"""Plans for per-station air quality metrics."""

from pyspark.sql import DataFrame, SparkSession

from motevault.jobs.publishing import publish_hourly_means
from motevault.jobs.release import publish_release
from motevault.operators import air_quality
from motevault.operators.averages import aggregate_daily_pm25
from motevault.operators.catalog import collect_valid_ranges
from motevault.plans.inputs import Inputs, resolve_output_folder


def hourly_station_means(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish every station's hourly means of particulates and weather."""
    inputs = Inputs(spark, tables)
    valid_ranges = collect_valid_ranges(inputs.table("variable_catalog"))
    return publish_hourly_means(
        inputs.readings(),
        valid_ranges,
        f"{resolve_output_folder(spark, output)}/hourly",
    )


def daily_air_quality_index(spark: SparkSession, tables: str) -> DataFrame:
    """Convert each station's daily PM2.5 to an air quality index and a health category."""
    return air_quality.compute_air_quality_index(
        aggregate_daily_pm25(Inputs(spark, tables).hourly_pm25())
    )


def nowcast_pm25(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the weighted twelve-hour PM2.5 mean that current-conditions reports use."""
    return air_quality.compute_nowcast(Inputs(spark, tables).hourly_pm25())


def humidity_corrected_pm25(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the standard humidity correction for optical sensors to hourly PM2.5."""
    return air_quality.apply_humidity_correction(Inputs(spark, tables).readings())


def publish_validated_pm25(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish validated and corrected PM2.5 from both layouts, and return the daily table."""
    inputs = Inputs(spark, tables)
    release_root = f"{resolve_output_folder(spark, output)}/releases"
    return publish_release(
        inputs.readings(), inputs.table("legacy_files"), release_root
    ).daily


def rolling_24h_pm25(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each station's trailing 24-hour PM2.5 mean and maximum at every reading timestamp."""
    return air_quality.compute_rolling_24h_stats(Inputs(spark, tables).readings())


def exceedance_episodes(spark: SparkSession, tables: str) -> DataFrame:
    """Find each station's episodes of three or more consecutive hours of high PM2.5."""
    return air_quality.find_exceedance_episodes(Inputs(spark, tables).hourly_pm25())


def gap_filled_hourly_pm25(spark: SparkSession, tables: str) -> DataFrame:
    """Fill short gaps in each station's hourly PM2.5 by linear interpolation."""
    return air_quality.interpolate_gaps(Inputs(spark, tables).hourly_pm25())


def pm25_period_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report daily PM2.5 by station and month, with subtotals and a total for the network."""
    return air_quality.build_period_report(
        aggregate_daily_pm25(Inputs(spark, tables).hourly_pm25())
    )


def diurnal_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each station's PM2.5 statistics by hour of day."""
    return air_quality.compute_diurnal_profile(Inputs(spark, tables).hourly_pm25())


def particle_size_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Convert cumulative particle counts to daily size distributions to identify smoke vs. dust."""
    return air_quality.compute_particle_size_profile(Inputs(spark, tables).readings())


def haze_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize each station's visibility over its clearest and haziest 20% of days."""
    return air_quality.summarize_haze(Inputs(spark, tables).readings())
