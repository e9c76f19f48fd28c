"""Serve explorer requests from the published manifest and predictably named daily files.

A *load* is the data the explorer fetches for one view. As in a browser, directories are never
listed, and a missing or corrupt file fails the entire load. Each file is read once for all loads.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motevault.functions.measures import count_non_null_measures, get_measure_by_name
from motevault.jobs.reporting import collect_examples
from motevault.operators import drift
from motevault.operators.explorer import clip_dates_to_range
from motevault.operators.inventory import group_dates_by_station
from motevault.operators.manifest import extract_manifest_inventory
from motevault.operators.selections import DEFAULT_VARIABLE
from motevault.schema import DOTTED_MEASURES, MEASURES, READING_COLUMNS, STATION_DAY
from motevault.scratch import materialize, materialize_with_count, scratch_scope
from motevault.sources.daily_files import daily_files
from motevault.sources.manifest import read_manifest

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ServingResult:
    """The status of each load, the rows of successful loads and the bad files of failed loads."""

    loads: DataFrame
    rows: DataFrame
    failures: DataFrame


def serve_loads(
    manifest_path: str, requests: DataFrame, output_path: str
) -> ServingResult:
    """Load each request and each station's default view, and write results to ``output_path``."""
    spark = requests.sparkSession
    with scratch_scope(spark):
        manifest = read_manifest(spark, manifest_path)
        stations = group_dates_by_station(extract_manifest_inventory(manifest.stations))
        loads = materialize(_build_loads(requests, stations))
        selected = clip_dates_to_range(loads.join(stations, "station"))
        days = materialize(
            selected.selectExpr(
                "load_id", "variable_name", "station", "explode(dates) AS date"
            )
        )
        files = daily_files(days.select(*STATION_DAY).distinct(), manifest.bucket_base)
        decoded = materialize(drift.decode_files(files, source_names=DOTTED_MEASURES))

        readings = drift.extract_readings(decoded)
        failures = _report_failures(days, drift.extract_file_findings(decoded))
        loaded_days = materialize(days.join(failures, "load_id", "left_anti"))
        rows = readings.join(loaded_days, STATION_DAY).selectExpr(
            "load_id", *READING_COLUMNS
        )
        result = ServingResult(
            loads=_build_load_outcomes(
                loads, days, failures, _compute_load_totals(loaded_days, readings)
            ),
            rows=rows.orderBy("load_id", F.asc_nulls_last("time_stamp")),
            failures=failures,
        )
        for name, table in vars(result).items():
            table.write.parquet(f"{output_path}/{name}")
    return ServingResult(
        *(spark.read.parquet(f"{output_path}/{name}") for name in vars(result))
    )


def _build_loads(requests: DataFrame, stations: DataFrame) -> DataFrame:
    view_columns = ["station", "start_date", "end_date", "variable_name"]
    requested = requests.selectExpr(
        "concat('request:', request_id) AS load_id", *view_columns
    )
    defaults = stations.selectExpr("concat('default:', station) AS load_id", "station")
    loads = requested.unionByName(defaults, allowMissingColumns=True)
    return loads.fillna({"variable_name": DEFAULT_VARIABLE})


def _report_failures(days: DataFrame, findings: DataFrame) -> DataFrame:
    failed_days = days.join(findings.filter("problem IS NOT NULL"), STATION_DAY)
    failures, failure_count = materialize_with_count(
        failed_days.selectExpr(
            "load_id", *STATION_DAY, "object_key AS address", "problem"
        )
    )
    if failure_count:
        examples = collect_examples(
            failures.selectExpr("concat(load_id, ' at ', address) AS place"), "place"
        )
        logger.warning(
            "Loads met %d bad file(s), among them %s", failure_count, examples
        )
    return failures


def _compute_load_totals(loaded_days: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute totals per load, pre-aggregating each file once even if several loads share it."""
    file_totals = readings.groupBy(*STATION_DAY).agg(
        F.expr("count(*) AS row_count"),
        F.sum(count_non_null_measures()).alias("value_count"),
        *(F.expr(f"sum({name}) AS {name}") for name in MEASURES),
    )
    return (
        loaded_days.join(file_totals, STATION_DAY, "left")
        .groupBy("load_id")
        .agg(
            F.expr("coalesce(sum(row_count), 0) AS row_count"),
            F.expr("coalesce(sum(value_count), 0) AS value_count"),
            F.sum(get_measure_by_name("variable_name")).alias("value_sum"),
        )
    )


def _build_load_outcomes(
    loads: DataFrame, days: DataFrame, failures: DataFrame, totals: DataFrame
) -> DataFrame:
    failed_dates = failures.groupBy("load_id").agg(
        F.expr("sort_array(collect_list(date)) AS bad")
    )
    return (
        loads.join(days.groupBy("load_id").count(), "load_id", "left")
        .join(failed_dates, "load_id", "left")
        .selectExpr(
            "load_id",
            "station",
            "coalesce(count, 0) AS file_count",
            "coalesce(bad, array()) AS bad_dates",
            "if(count IS NULL, 'no_data', if(bad IS NULL, 'loaded', 'failed')) AS status",
        )
        .join(totals, "load_id", "left")
    )
