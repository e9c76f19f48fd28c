"""Audits that reconcile the registry, the storage listing and the archive's content."""

from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motevault.functions.clock import utc_day
from motevault.functions.measures import count_non_null_measures
from motevault.operators import registry
from motevault.operators.inventory import data_objects
from motevault.operators.layout import join_on_station_day
from motevault.operators.responses import HAS_SAMPLES, latest_answers, parse_responses
from motevault.schema import READING_COLUMNS, READING_KEYS, STATION_DAY
from motevault.scratch import materialize

_union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)


def find_orphan_stations(objects: DataFrame, deployments: DataFrame) -> DataFrame:
    """Find archived stations with no registry record and report their storage usage."""
    return (
        data_objects(objects)
        .groupBy("station")
        .agg(
            F.expr("count(DISTINCT date) AS day_count"),
            F.expr("min(date) AS first_date"),
            F.expr("max(date) AS last_date"),
            F.expr("count(*) AS object_count"),
            F.expr("sum(size_bytes) AS total_bytes"),
        )
        .join(deployments.select("station").distinct(), "station", "left_anti")
    )


def generate_expected_days(deployments: DataFrame, run_date: date) -> DataFrame:
    """Generate each station's days from its first usable deployment to ``run_date`` (exclusive)."""
    yesterday = F.lit(run_date - timedelta(days=1))
    return registry.expand_calendar(
        _get_first_deployment_dates(deployments).withColumn("last_day", yesterday)
    )


def find_archive_gaps(
    deployments: DataFrame, inventory: DataFrame, run_date: date
) -> DataFrame:
    """Find ranges of expected days missing from the archive and classify them by position.

    Gaps are derived from the interval after each archived day, or before the first, so missing days
    are never enumerated, no matter how early a station was deployed.
    """
    start_dates = _get_first_deployment_dates(deployments)
    lower_bounds = inventory.selectExpr("station", "date AS before").union(
        start_dates.selectExpr("station", "date(NULL)")
    )
    next_date = F.lead("before").over(Window.partitionBy("station").orderBy("before"))
    return (
        lower_bounds.withColumn("after", next_date)
        .join(start_dates, "station")
        .selectExpr(
            "station",
            "greatest(before + 1, first_day) AS gap_start",
            f"least(after, DATE '{run_date}') - 1 AS gap_end",
            "bigint(datediff(gap_end, gap_start) + 1) AS day_count",
            """CASE
                WHEN before IS NULL AND after IS NULL THEN 'never'
                WHEN before IS NULL THEN 'leading'
                WHEN after IS NULL THEN 'trailing'
                ELSE 'hole'
            END AS gap_kind""",
        )
        .filter("day_count > 0")
    )


def compute_daily_availability(
    deployments: DataFrame, objects: DataFrame, run_date: date
) -> DataFrame:
    """Count the expected stations archived for each date, and how many arrived by the next day."""
    arrival_dates = (
        data_objects(objects)
        .groupBy(*STATION_DAY)
        .agg(F.min(utc_day("last_modified")).alias("arrived"))
    )
    expected_days = generate_expected_days(deployments, run_date).withColumn(
        "expected", F.lit(True)
    )
    return (
        expected_days.join(arrival_dates, STATION_DAY, "full")
        .groupBy("date")
        .agg(
            F.expr("count(expected) AS expected_count"),
            F.expr("count_if(expected AND arrived IS NOT NULL) AS archived_count"),
            F.expr("count_if(expected AND arrived <= date + 1) AS on_time_count"),
            F.expr("count_if(expected IS NULL) AS unexpected_count"),
        )
        .withColumn("availability", F.try_divide("archived_count", "expected_count"))
    )


def reconcile_station_days(
    objects: DataFrame, readings: DataFrame, legacy_files: DataFrame
) -> DataFrame:
    """Reconcile the storage listing with the archived content for each station-day."""
    sources = [
        data_objects(objects).selectExpr(*STATION_DAY, "size_bytes"),
        readings.selectExpr(*STATION_DAY, "true AS is_row"),
        data_objects(legacy_files).selectExpr(*STATION_DAY, "true AS is_legacy"),
    ]
    return (
        reduce(_union_by_name, sources)
        .groupBy(*STATION_DAY)
        .agg(
            F.expr("count(size_bytes) AS object_count"),
            F.expr("coalesce(sum(size_bytes), 0) AS total_bytes"),
            F.expr("count(is_row) AS row_count"),
            F.expr("count(is_legacy) AS legacy_count"),
            F.expr("count_if(size_bytes = 0) AS empty_count"),
        )
        .selectExpr(
            "* EXCEPT (empty_count)",
            """CASE
                WHEN object_count = 0 THEN 'unlisted'
                WHEN row_count + legacy_count = 0 THEN 'no_content'
                WHEN empty_count > 0 THEN 'empty_object'
                WHEN object_count > 1 THEN 'several_objects'
                ELSE 'ok'
            END AS finding""",
        )
    )


def shadowed_deployments(
    deployments: DataFrame, inventory: DataFrame, responses: DataFrame, run_date: date
) -> DataFrame:
    """Count the covered, claimed and hidden days for each usable deployment.

    A deployment is hidden on a day missing from the archive if its sensor has samples but the
    sensor that claims the day has none.
    """
    usable_deployments = deployments.filter(registry.IS_USABLE)
    claim_spans = materialize(registry.build_claim_spans(usable_deployments, run_date))
    claimed_counts = claim_spans.groupBy(*registry.REGISTRY_ORDER).agg(
        F.expr("sum(datediff(last_day, first_day) + 1) AS claimed_days")
    )
    days_with_samples = materialize(
        parse_responses(latest_answers(responses))
        .filter(HAS_SAMPLES)
        .select("sensor", "date")
    )
    empty_days = registry.find_missing_partitions(
        registry.expand_calendar(claim_spans), inventory
    ).join(days_with_samples, ["sensor", "date"], "left_anti")

    deployment_keys = ["station", "sensor", "deployment_date"]
    hidden_counts = (
        usable_deployments.select(*deployment_keys)
        .distinct()
        .join(days_with_samples, "sensor")
        .filter("date >= deployment_date")
        .join(materialize(empty_days.select(*STATION_DAY)), STATION_DAY, "left_semi")
        .groupBy(*deployment_keys)
        .agg(F.expr("count(*) AS hidden_days"))
    )
    return (
        usable_deployments.join(claimed_counts, registry.REGISTRY_ORDER, "left")
        .join(hidden_counts, deployment_keys, "left")
        .selectExpr(
            *registry.REGISTRY_ORDER,
            *deployment_keys,
            f"greatest(datediff(DATE '{run_date}', deployment_date), 0L) AS covered_days",
            "coalesce(claimed_days, 0) AS claimed_days",
            "coalesce(hidden_days, 0) AS hidden_days",
        )
    )


def attribute_readings(readings: DataFrame, deployments: DataFrame) -> DataFrame:
    """Match each station, date and sensor to the active deployment and flag mismatches.

    The as-of lookup runs once per station-day by forward-filling each station's deployments. The
    result is then joined to that day's sensors.
    """
    sensor_days = _aggregate_sensor_days(readings)
    deployment_events = registry.build_deployment_spans(deployments).selectExpr(
        "station",
        "deployment_date AS date",
        """struct(
            deployment_id, sensor AS deployed_sensor, deployment_date AS valid_from, valid_to
        ) AS installed""",
    )
    active_deployments = (
        _union_by_name(deployment_events, sensor_days.select(*STATION_DAY).distinct())
        .selectExpr(
            "*",
            # A range frame includes same-day deployments regardless of row order.
            "last(installed, true) OVER (PARTITION BY station ORDER BY date) AS in_force",
            "count(installed) OVER (PARTITION BY station) > 0 AS registered",
        )
        .filter("installed IS NULL")
    )
    return sensor_days.join(active_deployments, STATION_DAY).selectExpr(
        *sensor_days.columns,
        "in_force.*",
        """CASE
            WHEN in_force.deployed_sensor = sensor THEN 'match'
            WHEN in_force IS NOT NULL THEN 'other_sensor'
            WHEN registered THEN 'before_start'
            ELSE 'unregistered'
        END AS finding""",
    )


def sensor_tenures(readings: DataFrame) -> DataFrame:
    """Infer sensor tenures at each station from the readings, as the registry has no end dates.

    A reporting gap does not end a tenure, but a day on which the sensor reports only from other
    stations does, and ``ending`` is then ``moved``. Otherwise it is ``replaced`` if another sensor
    started on or after its last day and reported beyond that day, ``silent`` if the station kept
    reporting without it, and ``open`` in all other cases.
    """
    sensor_days = _aggregate_sensor_days(readings)
    ranked_dates = (
        sensor_days.select("sensor", "date")
        .distinct()
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY sensor ORDER BY date DESC) AS age"
        )
    )
    tenure_id_sql = (
        "age - row_number() OVER (PARTITION BY sensor, station ORDER BY date DESC)"
    )
    tenures = materialize(
        sensor_days.join(ranked_dates, ["sensor", "date"])
        .withColumn("stay", F.expr(tenure_id_sql))
        .groupBy("sensor", "station", "stay")
        .agg(
            F.expr("min(date) AS first_date"),
            F.expr("max(date) AS last_date"),
            F.expr("count(*) AS day_count"),
            F.expr("sum(row_count) AS row_count"),
            F.expr("min(age) > 1 AS moved"),
        )
    )
    station_stats = tenures.groupBy("station").agg(
        F.expr("max(last_date) AS station_end"),
        F.expr("max(array(first_date, last_date)) AS latest_stay"),
    )
    return tenures.join(station_stats, "station").selectExpr(
        "* EXCEPT (stay, moved, station_end, latest_stay)",
        """CASE
            WHEN moved THEN 'moved'
            WHEN latest_stay > array(last_date, last_date) THEN 'replaced'
            WHEN last_date < station_end THEN 'silent'
            ELSE 'open'
        END AS ending""",
    )


def compare_days(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Count added, withdrawn, changed and unchanged samples for each station-day in both inputs.

    Samples are keyed by sensor and timestamp, and those with a null timestamp are not counted. A
    sample is unchanged if both inputs have the same set of versions of it.
    """
    fetched = materialize(fetched)
    stored = join_on_station_day(
        stored, materialize(fetched.select(*STATION_DAY).distinct()), "left_semi"
    )
    versions = (
        stored.selectExpr(*READING_COLUMNS, "false AS is_new")
        .union(fetched.selectExpr(*READING_COLUMNS, "true"))
        .groupBy(*READING_COLUMNS)
        .agg(
            F.expr("bool_or(NOT is_new) AS in_old"), F.expr("bool_or(is_new) AS in_new")
        )
    )
    samples = versions.groupBy(*READING_KEYS).agg(
        F.expr("bool_or(in_old) AS is_stored"),
        F.expr("""CASE
                WHEN time_stamp IS NULL THEN NULL
                WHEN NOT bool_or(in_old) THEN 'added'
                WHEN NOT bool_or(in_new) THEN 'withdrawn'
                WHEN every(in_old AND in_new) THEN 'unchanged'
                ELSE 'changed'
            END AS fate"""),
    )
    change_types = ("added", "withdrawn", "changed", "unchanged")
    return (
        samples.groupBy(*STATION_DAY)
        .agg(
            F.expr("bool_or(is_stored) AS is_archived"),
            *(
                F.expr(f"count_if(fate = '{change}') AS {change}_samples")
                for change in change_types
            ),
        )
        .filter("is_archived")
        .drop("is_archived")
    )


def summarize_files(
    readings: DataFrame, period: str, distinct_columns: dict[str, str]
) -> DataFrame:
    """Compute row, value and file counts and the time range per station and ``period``.

    ``readings`` must have a ``file`` column. ``distinct_columns`` maps each additional output
    column to the input column whose distinct values it counts.
    """
    file_stats = readings.groupBy(
        "station", period, "file", *distinct_columns.values()
    ).agg(
        F.expr("count(*) AS row_count"),
        F.sum(count_non_null_measures()).alias("value_count"),
        F.expr("min(time_stamp) AS first_time"),
        F.expr("max(time_stamp) AS last_time"),
    )
    return file_stats.groupBy("station", period).agg(
        *(
            F.count_distinct(column).alias(name)
            for name, column in distinct_columns.items()
        ),
        F.expr("sum(row_count) AS row_count"),
        F.expr("sum(value_count) AS value_count"),
        F.expr("min(first_time) AS first_time"),
        F.expr("max(last_time) AS last_time"),
        F.expr("count(DISTINCT file) AS file_count"),
    )


def _aggregate_sensor_days(readings: DataFrame) -> DataFrame:
    counts = readings.groupBy(*STATION_DAY, "sensor").agg(
        F.expr("count(*) AS row_count")
    )
    return materialize(counts)


def _get_first_deployment_dates(deployments: DataFrame) -> DataFrame:
    usable_deployments = deployments.filter(registry.IS_USABLE)
    return usable_deployments.groupBy("station").agg(
        F.expr("min(deployment_date) AS first_day")
    )
