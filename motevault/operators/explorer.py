"""Views of the readings: by time range, as chart series and as a formatted table."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motevault.functions.display import format_number_sql, format_timestamp_sql
from motevault.functions.measures import unpivot_measures_sql
from motevault.operators.catalog import collect_referenced_measures
from motevault.operators.inventory import group_dates_by_station, get_recent_date_range
from motevault.operators.layout import join_on_station_day
from motevault.schema import MEASURES
from motevault.scratch import materialize


def filter_time_range(
    readings: DataFrame, station: str, start: datetime, end: datetime
) -> DataFrame:
    """Return one station's readings with ``start <= time_stamp < end``.

    Partitions are not pruned by ``date``, because samples may be stored in another day's partition.
    """
    timestamp = F.col("time_stamp")
    return readings.filter(
        (F.col("station") == station) & (timestamp >= start) & (timestamp < end)
    )


def sort_readings(readings: DataFrame) -> DataFrame:
    """Sort by station and timestamp, nulls last. A high-volume station spans many partitions."""
    return readings.orderBy("station", F.asc_nulls_last("time_stamp"), "sensor", "date")


def project_display_time(readings: DataFrame) -> DataFrame:
    """Convert the timestamp to epoch milliseconds (``_ts_ms``) for charts and text for tables."""
    return readings.selectExpr(
        "* EXCEPT (time_stamp)",
        "unix_millis(time_stamp) AS _ts_ms",
        f"{format_timestamp_sql('time_stamp')} AS time_stamp",
    )


def clip_dates_to_range(date_ranges: DataFrame) -> DataFrame:
    """Filter ``dates`` to ``start_date`` through ``end_date``, dropping rows with no dates left.

    A null bound defaults to the corresponding bound of the recent date range.
    """
    default_start, default_end = get_recent_date_range()
    bounds = {
        "start_date": F.coalesce("start_date", default_start),
        "end_date": F.coalesce("end_date", default_end),
    }
    dates_in_range = F.expr(
        "filter(dates, day -> day >= start_date AND day <= end_date)"
    )
    return (
        date_ranges.withColumns(bounds)
        .withColumn("dates", dates_in_range)
        .filter("size(dates) > 0")
    )


def explore(
    readings: DataFrame,
    inventory: DataFrame,
    station: str | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return the readings for archived days from ``start`` through ``end``, in display order.

    The range defaults to each station's last seven archived days. All stations are included unless
    ``station`` is set. The ``inventory`` may come from a listing or `extract_manifest_inventory`.
    """
    if station is not None:
        readings = readings.filter(F.col("station") == station)
    station_days = select_explorer_days(inventory, station, start, end)
    return project_display_time(
        sort_readings(join_on_station_day(readings, station_days, "left_semi"))
    )


def select_explorer_days(
    inventory: DataFrame, station: str | None, start: date | None, end: date | None
) -> DataFrame:
    """Select the station-days that `explore` shows."""
    if station is not None:
        inventory = inventory.filter(F.col("station") == station)
    date_ranges = group_dates_by_station(inventory).withColumns(
        {"start_date": F.lit(start).cast("date"), "end_date": F.lit(end).cast("date")}
    )
    return materialize(
        clip_dates_to_range(date_ranges).selectExpr("station", "explode(dates) AS date")
    )


def build_variable_series(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build one labelled point per timestamped reading and charted variable.

    A null ``y`` marks a gap.
    """
    charted_variables = catalog.filter("charted")
    measures = collect_referenced_measures(charted_variables, "variable_name")
    # Slot 0 is a null placeholder shared by all charted variables that are not measures.
    points = readings.filter("time_stamp IS NOT NULL").selectExpr(
        "station",
        "sensor",
        "unix_millis(time_stamp) AS x",
        unpivot_measures_sql(["double(NULL)", *measures]),
    )
    slot = F.array_position(
        F.lit(measures).cast("array<string>"), F.col("variable_name")
    )
    return points.join(
        charted_variables.withColumn("slot", slot.cast("int")), "slot"
    ).selectExpr("station", "sensor", "variable_name", "label", "x", "value AS y")


def build_display_expressions() -> dict[str, str]:
    """Map each reading column to SQL that formats it for display, preserving nulls."""
    return {
        "station": "station",
        "date": "string(date)",
        "sensor": "sensor",
        "time_stamp": format_timestamp_sql("time_stamp"),
        **{measure: format_number_sql(measure) for measure in MEASURES},
    }


def format_table(readings: DataFrame) -> DataFrame:
    """Format every column as a display string, replacing nulls with empty strings."""
    return readings.selectExpr(
        *(
            f"coalesce({sql}, '') AS {name}"
            for name, sql in build_display_expressions().items()
        )
    )
