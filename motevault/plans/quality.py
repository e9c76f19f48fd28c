"""Data quality plans: completeness, range validation, sensor fault detection and profiling."""

from pyspark.sql import DataFrame, SparkSession

from motevault.jobs.publishing import publish_validated
from motevault.operators import health, profiling
from motevault.operators.averages import aggregate_hourly_reference
from motevault.operators.catalog import collect_valid_ranges
from motevault.plans.inputs import Inputs, resolve_output_folder
from motevault.sources.tables import write_daily_table


def daily_completeness(spark: SparkSession, tables: str) -> DataFrame:
    """Report hourly coverage, duplicates and rows in the wrong date partition per station-day."""
    return health.compute_daily_completeness(Inputs(spark, tables).readings())


def measure_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile each measure per station: null and out-of-range counts, min, max and mean."""
    inputs = Inputs(spark, tables)
    valid_ranges = collect_valid_ranges(inputs.table("variable_catalog"))
    return profiling.profile_measures(inputs.readings(), valid_ranges)


def quarantine_bad_readings(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the readings with out-of-range values removed and return all quarantined records."""
    inputs = Inputs(spark, tables)
    output = resolve_output_folder(spark, output)
    valid_ranges = collect_valid_ranges(inputs.table("variable_catalog"))
    return publish_validated(
        inputs.readings(), valid_ranges, f"{output}/cleaned", f"{output}/quarantine"
    )


def reporting_outages(spark: SparkSession, tables: str) -> DataFrame:
    """Find gaps of more than two hours in each station's readings."""
    return health.reporting_outages(Inputs(spark, tables).readings())


def channel_agreement(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each sensor's two PM2.5 channels per day to detect failing hardware."""
    return health.compute_channel_agreement(Inputs(spark, tables).readings())


def stuck_sensor_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Find PM2.5 channels that report a constant value for six hours or more."""
    return health.find_stuck_runs(Inputs(spark, tables).readings())


def pm25_spikes(spark: SparkSession, tables: str) -> DataFrame:
    """Flag individual PM2.5 samples that spike far above the rolling median."""
    return health.pm25_spikes(Inputs(spark, tables).readings())


def collocation_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate collocated sensors against their hourly median PM2.5."""
    return health.collocation_comparison(Inputs(spark, tables).readings())


def monitor_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each station's PM2.5 with the reference monitor at its site."""
    inputs = Inputs(spark, tables)
    reference = aggregate_hourly_reference(inputs.table("monitor_hours"))
    return health.compare_with_reference(inputs.hourly_pm25(), reference)


def approx_measure_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate network-wide daily quantiles for each measure."""
    return profiling.estimate_daily_quantiles(Inputs(spark, tables).readings())


def approx_distinct_samples(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write daily sketches and estimate distinct sample counts per day, per week and overall."""
    sketches = profiling.build_daily_sample_sketches(Inputs(spark, tables).readings())
    stored_sketches = write_daily_table(
        sketches, f"{resolve_output_folder(spark, output)}/sketches", "date", []
    )
    return profiling.estimate_distinct_samples(stored_sketches)


def frequent_measure_values(spark: SparkSession, tables: str) -> DataFrame:
    """Find values with a frequency of at least 1% per measure, such as zeros from dead channels."""
    return profiling.find_frequent_values(Inputs(spark, tables).readings())


def station_preview_sample(
    spark: SparkSession, tables: str, seed: int = 0
) -> DataFrame:
    """Randomly sample 100 readings per station so that high-volume stations do not dominate."""
    return profiling.sample_per_station(Inputs(spark, tables).readings(), seed=seed)
