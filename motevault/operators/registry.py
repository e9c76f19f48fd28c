"""Parse the deployment registry and derive the station-days expected in the archive.

Each record assigns a sensor to a station from a start date, with no end date. Ties are always
broken by registry order: page number, then position within the page.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from motevault.functions.clock import SECONDS_PER_DAY, day_start_seconds
from motevault.functions.parsing import parse_iso_date, parse_json_object
from motevault.operators.layout import with_non_inlined_column
from motevault.operators.ranking import first_per_key
from motevault.schema import MEASURES, STATION_DAY

REGISTRY_ORDER = ["page_no", "record_no"]
IS_USABLE = "station IS NOT NULL AND sensor IS NOT NULL AND deployment_date IS NOT NULL"

# The subset of registry page fields that the archiver reads.
_PAGE_SCHEMA = """records array<struct<fields struct<
    `Deployment ID` string,
    `Registration ID` string,
    `Station ID` array<string>,
    `Deployment Date` string
>>>"""


def unreadable_pages(pages: DataFrame) -> DataFrame:
    """Return pages that do not parse as a single JSON object matching the registry schema."""
    return pages.filter(parse_json_object("body", _PAGE_SCHEMA).isNull())


def read_deployments(pages: DataFrame) -> DataFrame:
    """Parse readable pages into one row per record, with nulls for missing fields.

    ``station`` is the first entry in the record's station list. ``sensor`` is always a string, even
    when the registry provides a number. Whitespace and case are preserved.
    """
    parsed = with_non_inlined_column(
        pages, "page", parse_json_object("body", _PAGE_SCHEMA)
    )
    records = parsed.selectExpr(
        "page_no", "posexplode(page.records.fields) AS (record_no, fields)"
    )
    return records.select(
        *REGISTRY_ORDER,
        F.expr("fields.`Deployment ID` AS deployment_id"),
        F.expr("nullif(get(fields.`Station ID`, 0), '') AS station"),
        F.expr("nullif(fields.`Registration ID`, '') AS sensor"),
        parse_iso_date(F.col("fields.`Deployment Date`")).alias("deployment_date"),
    )


def validate_deployments(deployments: DataFrame, run_date: date) -> DataFrame:
    """Add a ``verdict`` column: ``ok``, or the reason the record yields nothing to archive."""
    dedup_keys = ["station", "sensor", "deployment_date"]
    originals = first_per_key(deployments.filter(IS_USABLE), dedup_keys, REGISTRY_ORDER)
    original_flags = originals.selectExpr(*REGISTRY_ORDER, "true AS is_original")
    verdict_sql = f"""
        CASE
            WHEN station IS NULL THEN 'no_station'
            WHEN sensor IS NULL THEN 'no_sensor'
            WHEN deployment_date IS NULL THEN 'no_start'
            WHEN is_original IS NULL THEN 'repeat'
            WHEN deployment_date >= DATE '{run_date}' THEN 'future'
            ELSE 'ok'
        END AS verdict"""
    return deployments.join(original_flags, REGISTRY_ORDER, "left").selectExpr(
        *deployments.columns, verdict_sql
    )


def get_first_deployment(deployments: DataFrame) -> DataFrame:
    """Return each station's first record in registry order, even if unusable or not the earliest."""
    return first_per_key(
        deployments.filter("station IS NOT NULL"), ["station"], REGISTRY_ORDER
    )


def build_deployment_spans(deployments: DataFrame) -> DataFrame:
    """Keep the first usable record per station and start date, and add ``valid_to``.

    ``valid_to`` is the day before the next start date, or null for the latest one. Deduplication
    limits each station to one record per calendar day, regardless of its input size.
    """
    deduplicated = first_per_key(
        deployments.filter(IS_USABLE), ["station", "deployment_date"], REGISTRY_ORDER
    )
    next_start = F.lead("deployment_date").over(_deployment_date_window())
    return deduplicated.withColumn("valid_to", F.date_sub(next_start, 1))


def build_claim_spans(deployments: DataFrame, run_date: date) -> DataFrame:
    """Build ``first_day`` to ``last_day`` date ranges, each with the record that claims it.

    A day is assigned to the first record in registry order that starts on or before it, so the
    assignment can change only on a start date. The last range ends the day before ``run_date``.
    """
    yesterday = F.lit(run_date - timedelta(days=1))
    record = F.struct(*REGISTRY_ORDER, "sensor", "deployment_id")
    return (
        build_deployment_spans(deployments)
        .select(
            "station",
            F.min(record).over(_deployment_date_window()).alias("claim"),
            F.col("deployment_date").alias("first_day"),
            F.least("valid_to", yesterday).alias("last_day"),
        )
        .filter("first_day <= last_day")
        .select("station", "claim.*", "first_day", "last_day")
    )


def expand_calendar(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per ``date`` from ``first_day`` to ``last_day``, inclusive."""
    return (
        spans.filter("first_day <= last_day")
        .withColumn("date", F.expr("explode(sequence(first_day, last_day))"))
        .drop("first_day", "last_day")
    )


def claim_station_days(deployments: DataFrame, run_date: date) -> DataFrame:
    """Return each station-day expected in the archive by ``run_date``, with its claiming record."""
    return expand_calendar(build_claim_spans(deployments, run_date))


def find_missing_partitions(claims: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return claimed station-days missing from the archive, including historical gaps."""
    return claims.join(inventory, STATION_DAY, "left_anti")


def plan_requests(
    claims: DataFrame, source_names: Sequence[str] = MEASURES
) -> DataFrame:
    """Build a history request for each claimed day."""
    return claims.select(
        *STATION_DAY, "sensor", "deployment_id", *build_request_parameters(source_names)
    )


def build_request_parameters(source_names: Sequence[str] = MEASURES) -> list[Column]:
    """Build history service parameters that request all measures for a UTC ``date``, unaveraged."""
    start = day_start_seconds("date")
    return [
        start.alias("start_timestamp"),
        (start + SECONDS_PER_DAY).alias("end_timestamp"),
        F.lit(0).alias("average"),
        F.lit(",".join(source_names)).alias("fields"),
    ]


def _deployment_date_window() -> WindowSpec:
    return Window.partitionBy("station").orderBy("deployment_date")
