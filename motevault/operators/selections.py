"""Process a table of explorer requests in a single batch.

`resolve_requests` converts requests into *selections*: requests with the archived ``dates`` they
cover. Downstream joins use station and date as keys, never a date range, so a frequently requested
station is distributed by day and adaptive query execution splits any remaining skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motevault.functions.measures import get_measure_by_name, is_measure_name
from motevault.operators.catalog import collect_referenced_measures
from motevault.operators.explorer import build_display_expressions, clip_dates_to_range
from motevault.operators.inventory import group_dates_by_station
from motevault.operators.layout import join_on_station_day
from motevault.operators.ranking import top_n_per_key
from motevault.schema import READING_COLUMNS, READING_KEYS, STATION_DAY
from motevault.scratch import materialize, materialize_with_metrics
from motevault.session import WINDOW_GROUP_LIMIT_KEY, get_task_count

DEFAULT_VARIABLE = "pm2_5_atm_a"
PAGE_SIZE = 50
CHART_BUCKETS = 100

_SERIES_DAY = [*STATION_DAY, "variable_name"]
_SORT_SETTINGS = ["sort_column", "sort_desc"]
_ASCII_WHITESPACE_PATTERN = r"[ \t\n\x0B\f\r]+"
_PARTIAL_NUMBER_PATTERN = r"^-?[0-9]*\.?[0-9]*$"


def resolve_requests(requests: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return requests that match any archived day, with matching ``dates`` and defaults applied."""
    selections = clip_dates_to_range(
        requests.join(group_dates_by_station(inventory), "station")
    )
    return selections.fillna({"variable_name": DEFAULT_VARIABLE})


def select_files(selections: DataFrame, bucket_base: str) -> DataFrame:
    """Build each selected day's partition folder and file URL from the naming convention."""
    base_url = F.lit(bucket_base.rstrip("/"))
    folder = F.concat(
        base_url, F.expr("concat('/station=', station, '/date=', string(date))")
    )
    return (
        selections.selectExpr("request_id", "explode(dates) AS date", "station")
        .withColumn("folder", folder)
        .withColumn(
            "url", F.expr("concat(folder, '/', station, '_', string(date), '.parquet')")
        )
    )


def summarize_selections(selections: DataFrame, readings: DataFrame) -> DataFrame:
    """Count the files and rows each selection loads, pre-aggregating row counts by station-day."""
    request_columns = ["request_id", "station", "start_date", "end_date"]
    return (
        selections.selectExpr(*request_columns, "explode(dates) AS date")
        .join(readings.groupBy(*STATION_DAY).count(), STATION_DAY, "left")
        .groupBy(*request_columns)
        .agg(
            F.expr("count(*) AS file_count"),
            F.expr("coalesce(sum(count), 0) AS row_count"),
        )
    )


def build_chart_points(selections: DataFrame, readings: DataFrame) -> DataFrame:
    """Return time-ordered points per selection: ``x`` in epoch milliseconds, null ``y`` for gaps.

    A station's rows are concentrated in a few files, so points are repartitioned across all tasks
    before the join fans them out to each request.
    """
    selected_days = _explode_selected_days(selections, "request_id", "variable_name")
    return (
        _extract_series_points(readings, selected_days)
        .repartition(get_task_count(readings.sparkSession))
        .join(selected_days, _SERIES_DAY)
        .select("request_id", "station", "variable_name", "x", "y")
        .orderBy("request_id", "x")
    )


def downsample_charts(
    selections: DataFrame, readings: DataFrame, num_buckets: int = CHART_BUCKETS
) -> DataFrame:
    """Downsample each selection's series to at most ``num_buckets`` equal-width time buckets.

    Each bucket reports its minimum, maximum and gap count. Points are pre-aggregated by timestamp
    before the join to charts, so the cost per chart does not grow with a station's sensor count.
    """
    requests, views = _deduplicate_views(selections, ["variable_name"])
    view_days = _explode_selected_days(views, "view_id", "variable_name")
    timestamp_stats = materialize(
        _extract_series_points(readings, view_days)
        .groupBy(*_SERIES_DAY, "x")
        .agg(
            F.expr("count(*) AS point_count"),
            F.expr("count_if(y IS NULL) AS gap_count"),
            F.expr("min(y) AS y_min"),
            F.expr("max(y) AS y_max"),
        )
    )
    time_bounds = (
        timestamp_stats.groupBy(*_SERIES_DAY)
        .agg(F.expr("min(x) AS low"), F.expr("max(x) AS high"))
        .join(view_days, _SERIES_DAY)
        .selectExpr(
            *_SERIES_DAY,
            "view_id",
            "min(low) OVER (PARTITION BY view_id) AS low",
            "max(high) OVER (PARTITION BY view_id) AS high",
        )
    )
    downsampled = (
        timestamp_stats.join(time_bounds, _SERIES_DAY)
        .groupBy(
            "view_id",
            F.expr(f"int({num_buckets} * (x - low) div (high - low + 1)) AS bucket"),
        )
        .agg(
            F.expr("sum(point_count) AS point_count"),
            F.expr("sum(gap_count) AS gap_count"),
            F.expr("min(x) AS x_first"),
            F.expr("max(x) AS x_last"),
            F.expr("min(y_min) AS y_min"),
            F.expr("max(y_max) AS y_max"),
        )
    )
    return (
        requests.select("view_id", "request_id")
        .join(downsampled, "view_id")
        .drop("view_id")
    )


def search_rows(selections: DataFrame, readings: DataFrame) -> DataFrame:
    """Return selected readings whose display values contain every token in ``search_text``.

    Matching is literal and case-insensitive. Each day's rows are formatted as text before the join
    to requests. Measure columns are read only for requests with a token that could be part of a
    number.
    """
    tokens = F.split(
        F.lower(F.coalesce("search_text", F.lit(""))), _ASCII_WHITESPACE_PATTERN
    )
    tokenized = selections.withColumn(
        "words", F.array_distinct(F.array_remove(tokens, ""))
    ).withColumn(
        "seeks_number",
        F.exists("words", lambda token: token.rlike(_PARTIAL_NUMBER_PATTERN)),
    )
    selected_days = _explode_selected_days(
        tokenized, "request_id", "words", "seeks_number"
    )
    display_exprs = build_display_expressions()

    def find_matches(search_days: DataFrame, columns: Sequence[str]) -> DataFrame:
        # Tokens contain no spaces, so the space separator prevents matches across columns.
        text_sql = f"lower(concat_ws(' ', {', '.join(display_exprs[name] for name in columns)})) AS text"
        return (
            join_on_station_day(
                readings, search_days.select(*STATION_DAY).distinct(), "left_semi"
            )
            .selectExpr("*", text_sql)
            .join(search_days, STATION_DAY)
            .filter("forall(words, word -> contains(text, word))")
            .selectExpr("request_id", *readings.columns)
        )

    return find_matches(selected_days.filter("seeks_number"), READING_COLUMNS).union(
        find_matches(selected_days.filter("NOT seeks_number"), READING_KEYS)
    )


def paginate_rows(
    selections: DataFrame, readings: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return page ``page_index`` of each selection, ordered by ``sort_column`` (default: time).

    Nulls sort last in both directions, and ties are broken by time, sensor and date. Each day is
    ranked once per sort order and limited to the top N rows needed by the deepest page before the
    join to selections. This avoids sorting a large, frequently requested station for every request.
    Pages too deep for Spark's pre-shuffle window group limit are ranked separately so they do not
    slow down the others.
    """
    normalized = selections.withColumns(
        {
            "sort_column": F.when(is_measure_name("sort_column"), F.col("sort_column")),
            "sort_desc": F.expr("sort_desc IS TRUE"),
            "page_end": F.expr(f"(greatest(page_index, 0) + 1L) * {page_size}"),
        }
    ).fillna({"sort_column": "time_stamp"})
    requests, views = _deduplicate_views(normalized, [*_SORT_SETTINGS, "page_end"])
    is_shallow = f"page_end <= {readings.sparkSession.conf.get(WINDOW_GROUP_LIMIT_KEY)}"
    pages, max_page_ends = materialize_with_metrics(
        views.selectExpr(
            "view_id", "page_end", *_SORT_SETTINGS, "station", "explode(dates) AS date"
        )
        .join(readings.groupBy(*STATION_DAY).count(), STATION_DAY, "left")
        .withColumn("size", F.expr("sum(count) OVER (PARTITION BY view_id)"))
        .filter(f"size > page_end - {page_size}"),
        shallow=F.expr(f"coalesce(max(if({is_shallow}, page_end, NULL)), 1)"),
        deep=F.expr(f"max(if({is_shallow}, NULL, page_end))"),
    )

    shallow_pages = pages.filter(is_shallow)
    ranked = _rank_view_rows(
        shallow_pages,
        _build_sortable_rows(readings, shallow_pages),
        max_page_ends["shallow"],
    )
    if max_page_ends["deep"]:
        deep_pages = pages.filter(f"NOT {is_shallow}")
        sortable_rows = materialize(_build_sortable_rows(readings, deep_pages))
        ranked = ranked.unionByName(
            _rank_view_rows(deep_pages, sortable_rows, max_page_ends["deep"])
        )
    return (
        ranked.filter(f"place > page_end - {page_size} AND place <= page_end")
        .join(requests.select("view_id", "request_id"), "view_id")
        .selectExpr(
            "request_id",
            "bigint(place) AS row_no",
            *READING_KEYS[1:],
            "sort_value",
            "size AS total_rows",
        )
    )


def _build_sortable_rows(readings: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the rows for the days in ``pages``, once per requested sort order."""
    value = get_measure_by_name(
        "sort_column", collect_referenced_measures(pages, "sort_column")
    )
    return join_on_station_day(
        readings, pages.select(*STATION_DAY, *_SORT_SETTINGS).distinct()
    ).select(*READING_KEYS, *_SORT_SETTINGS, value.alias("sort_value"))


def _rank_view_rows(
    pages: DataFrame, sortable_rows: DataFrame, max_rank: int
) -> DataFrame:
    """Return the top ``max_rank`` rows of each view, with their rank in ``place``."""
    day_sort_keys = [*STATION_DAY, *_SORT_SETTINGS]
    candidates = (
        top_n_per_key(sortable_rows, day_sort_keys, _build_table_sort_order(), max_rank)
        .join(pages, day_sort_keys)
        .filter("place <= page_end")
        .drop("place")
    )
    return top_n_per_key(candidates, ["view_id"], _build_table_sort_order(), max_rank)


def _extract_series_points(readings: DataFrame, selected_days: DataFrame) -> DataFrame:
    """Extract points once per distinct station-day and variable in ``selected_days``."""
    value = get_measure_by_name(
        "variable_name", collect_referenced_measures(selected_days, "variable_name")
    )
    timestamped = readings.filter("time_stamp IS NOT NULL")
    return join_on_station_day(
        timestamped, selected_days.select(*_SERIES_DAY).distinct()
    ).select(*_SERIES_DAY, F.unix_millis("time_stamp").alias("x"), value.alias("y"))


def _build_table_sort_order() -> list[Column | str]:
    """Build one ascending sort order for all requests, negating values for descending sorts."""
    newest_first = "sort_desc AND sort_column = 'time_stamp'"
    by_value = F.expr("if(sort_desc, -1, 1) * sort_value")
    by_time = F.expr(f"if({newest_first}, -1, 1) * unix_micros(time_stamp)")
    return [by_value.asc_nulls_last(), by_time.asc_nulls_last(), "sensor", "date"]


def _explode_selected_days(selections: DataFrame, *columns: str) -> DataFrame:
    """Return one row per selected day, materialized so that join planning uses the actual size."""
    return materialize(
        selections.selectExpr("station", "explode(dates) AS date", *columns)
    )


def _deduplicate_views(
    selections: DataFrame, settings: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Assign one ``view_id`` to selections with the same station, dates and ``settings``.

    Returns all selections, and one representative per view so that shared work runs only once.
    """
    view_keys = ["station", "dates", *settings]
    view_ids = selections.groupBy(*view_keys).agg(F.min("request_id").alias("view_id"))
    requests = materialize(selections.join(view_ids, view_keys))
    return requests, requests.filter("request_id = view_id")
