import math
import random
from decimal import ROUND_HALF_UP, Decimal

from motevault.functions.display import format_number_sql
from motevault.operators.averages import aggregate_daily_pm25, hourly_pm25
from motevault.operators.explorer import project_display_time
from motevault.plans import explorer, explorer_sql
from motevault.session import WINDOW_GROUP_LIMIT_KEY
from tests.awkward import EDGE_CASE_NUMBERS
from tests.support import (
    assert_matches_sql,
    at,
    day,
    make_df,
    object_key,
    reading,
    collect_rows,
)


def test_format_number_rounds_from_exact_binary_value(spark):
    rng = random.Random(1)
    near_ties = [thousandths / 1000 for thousandths in range(-3005, 20_000, 10)]
    values = [
        *EDGE_CASE_NUMBERS,
        *near_ties,
        *(
            math.nextafter(value, toward)
            for value in near_ties
            for toward in (-math.inf, math.inf)
        ),
        *(rng.uniform(-1, 1) * 10 ** rng.randrange(-8, 16) for _ in range(5000)),
        1e20,
    ]

    def format_exact(value: float) -> str:
        if value.is_integer():
            return str(int(value))
        return str(Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP))

    values_df = make_df(spark, [{"value": value} for value in values], "value double")
    formatted = collect_rows(values_df.selectExpr("value", format_number_sql("value")))
    assert [
        (value, text) for value, text in formatted if text != format_exact(value)
    ] == []


def test_timestamps_are_utc_regardless_of_session_time_zone(spark, settings):
    rows = [reading("a", at(f"07 {hour:02d}:05:09.987654"), hour) for hour in range(24)]
    readings_df = make_df(spark, rows, "readings")
    settings({"spark.sql.session.timeZone": "Asia/Kathmandu"})

    timestamps = collect_rows(project_display_time(readings_df), "_ts_ms", "time_stamp")
    assert min(timestamps) == (1759795509987, "2025-10-07 00:05:09")
    assert min(collect_rows(hourly_pm25(readings_df), "hour_start")) == (
        at("07 00:00"),
    )
    assert collect_rows(aggregate_daily_pm25(hourly_pm25(readings_df))) == [
        ("a", day(7), 24, 11.5)
    ]


def test_readings_are_sorted_by_station_and_timestamp_nulls_last(spark, awkward_tables):
    rows = collect_rows(
        explorer.explore_recent_readings(spark, awkward_tables), "station", "_ts_ms"
    )
    assert any(ts_ms is None for _, ts_ms in rows)
    assert rows == sorted(rows, key=lambda row: (row[0], row[1] or math.inf))


def test_points_are_sorted_by_request_and_timestamp(spark, awkward_tables):
    points = collect_rows(
        explorer.explore_selections(spark, awkward_tables), "request_id", "x"
    )
    assert points and points == sorted(points)


def test_select_files_strips_trailing_slashes_from_base_url(spark, awkward_tables):
    files_df = explorer.select_files(spark, awkward_tables, "https://archive.example//")
    url = "https://archive.example/station=007/date=2025-10-07/007_2025-10-07.parquet"
    assert (url,) in collect_rows(files_df, "url")


def test_pagination_matches_sql_beyond_window_group_limit(
    spark, settings, awkward_tables
):
    settings({WINDOW_GROUP_LIMIT_KEY: "10"})
    pages_df = explorer.page_selections(spark, awkward_tables)
    assert_matches_sql(pages_df, explorer_sql.PAGE_SELECTIONS, awkward_tables)


def test_search_terms_match_literally_across_columns(run_plan):
    searches = {
        "HILL 12.35": [12.345],
        "12.345": [],
        "1.": [],
        "%": [],
        " ": [100, 12.345],
    }
    result = run_plan(
        explorer.search_selections,
        archive_objects=[{"object_key": object_key("Hill", day(1))}],
        readings=[reading("Hill", at("01 08:00"), value) for value in (12.345, 100)],
        explorer_requests=[
            {"request_id": request_id, "station": "Hill", "search_text": text}
            for request_id, text in enumerate(searches)
        ],
    )
    expected = {
        (n, value) for n, values in enumerate(searches.values()) for value in values
    }
    assert {(row[0], row[-1]) for row in result} == expected


def test_downsample_assigns_last_point_to_last_bucket(run_plan):
    points = {"00:00:00": 1, "00:00:01": None, "00:00:01.001": 5, "00:01:40": 9}
    result = run_plan(
        explorer.chart_downsample,
        archive_objects=[{"object_key": object_key("a", day(1))}],
        readings=[
            reading("a", at(f"01 {time}"), value) for time, value in points.items()
        ],
        explorer_requests=[{"request_id": 1, "station": "a"}],
    )
    expected = [(0, 2, 1, 1, 1), (1, 1, 0, 5, 5), (99, 1, 0, 9, 9)]
    assert sorted((*row[1:4], *row[6:]) for row in result) == expected
