"""Ingestion plans: read the registry, fetch from the history service and archive as Parquet."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motevault.jobs.backfill import Backfill, load_registry
from motevault.jobs.fetch import fetch_history, get_request_outcomes
from motevault.jobs.migration import materialize_and_report
from motevault.jobs.nightly import Publication, run_nightly
from motevault.jobs.publishing import quarantine_responses
from motevault.operators import drift, registry
from motevault.operators.inventory import build_inventory, merge_inventory
from motevault.operators.layout import join_on_station_day, ensure_parallelism
from motevault.operators.refetch import build_refetch_requests
from motevault.operators.responses import (
    decode_samples,
    parse_responses,
    service_report,
)
from motevault.plans.inputs import BUCKET_BASE, RUN_DATE, Inputs, resolve_output_folder
from motevault.schema import STATION_DAY
from motevault.scratch import materialize
from motevault.sources.archive import scan_archive
from motevault.sources.exports import read_metadata_or_empty
from motevault.sources.history import RateLimit, RecordedHistory

# Replaying recorded responses needs no throttling; a live service allows one request per second.
PLAYBACK_PER_SECOND = 20_000


def nightly_archive_run(
    spark: SparkSession,
    tables: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Archive missing station-days, publish the manifest and return per-station write counts."""
    inputs = Inputs(spark, tables)
    output = resolve_output_folder(spark, output)
    metadata = read_metadata_or_empty(spark, lambda: inputs.table("station_meta"))
    publication = Publication(f"{output}/manifest.json", BUCKET_BASE)
    backfill = _create_backfill(inputs, output, strict)
    return run_nightly(backfill, run_date, metadata, publication).stations()


def backfill_archive(
    spark: SparkSession,
    tables: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Backfill the station-days missing from the archive and return the written readings."""
    backfill = _create_backfill(
        Inputs(spark, tables), resolve_output_folder(spark, output)
    )
    fetched_days = backfill.run(run_date).answered_days
    archived_readings = scan_archive(
        spark, backfill.root, in_tasks=True, days=fetched_days
    )
    return join_on_station_day(archived_readings, fetched_days, "left_semi")


def backfill_resume(
    spark: SparkSession,
    tables: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Backfill two run dates, interrupting and resuming the second; summarize the days written."""
    backfill = _create_backfill(
        Inputs(spark, tables), resolve_output_folder(spark, output)
    )
    backfill.run(run_date - timedelta(days=2))
    backfill.run(run_date, chunks=2, max_chunks=1)
    backfill.run(run_date)
    if backfill.run(run_date).counts.days_written:
        raise RuntimeError("The restarted backfill had left days unwritten")
    return (
        scan_archive(spark, backfill.root, with_file=True, measures=[], in_tasks=True)
        .groupBy("station", "date", "sensor")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("min(time_stamp) AS first_time"),
            F.expr("max(time_stamp) AS last_time"),
            F.expr("count(DISTINCT file) AS file_count"),
        )
    )


def validate_registry(
    spark: SparkSession, tables: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Flatten the registry into deployment records and return each with its validation status."""
    loaded_registry = load_registry(Inputs(spark, tables).table("registry_pages"))
    return registry.validate_deployments(loaded_registry.deployments, run_date)


def claim_station_days(
    spark: SparkSession, tables: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Map each station-day that should be archived to the registry record that owns it."""
    claims = registry.claim_station_days(Inputs(spark, tables).deployments(), run_date)
    return claims.select(
        *STATION_DAY, "sensor", "deployment_id", *registry.REGISTRY_ORDER
    )


def plan_missing_requests(
    spark: SparkSession, tables: str, run_date: date = RUN_DATE
) -> DataFrame:
    """List the history requests a backfill would send (dry run)."""
    inputs = Inputs(spark, tables)
    claims = registry.claim_station_days(inputs.deployments(), run_date)
    return registry.plan_requests(
        registry.find_missing_partitions(claims, inputs.inventory())
    )


def plan_refetch_requests(
    spark: SparkSession, tables: str, run_date: date = RUN_DATE
) -> DataFrame:
    """List refetch requests for archived station-days with insufficient hourly coverage."""
    inputs = Inputs(spark, tables)
    claims = materialize(registry.claim_station_days(inputs.deployments(), run_date))
    legacy_files = inputs.optional_table("legacy_files")
    decoded_files = materialize_and_report(drift.decode_files(legacy_files))
    readings = inputs.readings().unionByName(drift.extract_readings(decoded_files))
    # An empty file counts as an archived day even if it is missing from the object listing.
    inventory = merge_inventory(inputs.inventory(), build_inventory(legacy_files))
    return build_refetch_requests(readings, inventory, claims)


def throttled_history_fetch(
    spark: SparkSession,
    tables: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
    per_second: float = PLAYBACK_PER_SECOND,
    strict: bool = False,
) -> DataFrame:
    """Land raw history for missing days under a shared rate limit and return request outcomes."""
    requests = materialize(plan_missing_requests(spark, tables, run_date))
    rate_limit = RateLimit(per_second, workers=spark.sparkContext.defaultParallelism)
    service = RecordedHistory(
        Inputs(spark, tables).table("history_responses"), rate_limit
    )
    landing_path = f"{resolve_output_folder(spark, output)}/responses"
    return get_request_outcomes(
        requests, fetch_history(requests, service, landing_path, strict=strict)
    )


def validate_responses(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Validate raw responses, quarantine invalid ones and report schema drift in the headers."""
    responses = _load_responses(spark, tables)
    return quarantine_responses(
        responses, f"{resolve_output_folder(spark, output)}/quarantine"
    )


def history_service_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report the history service's daily reliability, including failures recovered by retries."""
    return service_report(parse_responses(_load_responses(spark, tables)))


def decode_history(spark: SparkSession, tables: str) -> DataFrame:
    """Decode the samples in all valid responses into typed readings."""
    return decode_samples(parse_responses(_load_responses(spark, tables)))


def _load_responses(spark: SparkSession, tables: str) -> DataFrame:
    return ensure_parallelism(
        Inputs(spark, tables).table("history_responses"), "response_id"
    )


def _create_backfill(inputs: Inputs, output: str, strict: bool = False) -> Backfill:
    return Backfill(
        registry=load_registry(inputs.table("registry_pages"), strict=strict),
        service=RecordedHistory(inputs.table("history_responses")),
        root=f"{output}/archive",
        work_folder=output,
        listed_days=inputs.inventory(),
        strict=strict,
    )
