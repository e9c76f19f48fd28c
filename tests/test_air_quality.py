"""Tests for the air quality reports, using time series with hand-calculated results."""

from datetime import UTC, date, datetime, timedelta

import pytest

from motevault.operators.air_quality import compute_rolling_24h_stats
from motevault.plans import air_quality, air_quality_sql, network
from motevault.plans.inputs import Inputs
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    day,
    hour,
    make_hourly_series,
    reading,
    make_complete_days,
    write_tables,
)

PARTICLE_SIZES = ("0_3", "0_5", "1_0", "2_5", "5_0", "10_0")


def test_aqi_category_uses_pm25_truncated_to_one_decimal(run_plan):
    expected = {
        9.09: (9.0, 50, "good"),
        9.1: (9.1, 51, "moderate"),
        45.0: (45.0, 124, "sensitive"),
        325.4: (325.4, 500, "hazardous"),
        900.0: (900.0, 500, "hazardous"),
    }
    rows = [
        *make_complete_days("a", expected),
        *make_hourly_series("seventeen hours", [5] * 17),
    ]
    actual = run_plan(air_quality.daily_air_quality_index, readings=rows)
    assert sorted(actual) == [
        ("a", day(n), 18, *row) for n, row in enumerate(expected.values(), 1)
    ]


def test_nowcast_requires_two_of_last_three_hours(run_plan):
    rows = [
        *make_hourly_series("a", [10, None, 40, None, None, 20]),
        *make_hourly_series("b", [8, 10]),
    ]
    assert_same_rows(
        run_plan(air_quality.nowcast_pm25, readings=rows),
        [
            ("a", hour(0), 10.0, 1, None),
            ("a", hour(2), 40.0, 2, (40 + 10 / 4) / 1.25),
            ("a", hour(5), 20.0, 3, None),
            ("b", hour(0), 8.0, 1, None),
            ("b", hour(1), 10.0, 2, (10 + 8 * 0.8) / 1.8),
        ],
    )


def test_humidity_correction_clamps_at_zero_and_requires_valid_humidity(run_plan):
    inputs = [(10, 50), (0, 100), (10, 255)]
    rows = [
        reading("a", hour(n), pm25, humidity_a=humidity)
        for n, (pm25, humidity) in enumerate(inputs)
    ]
    actual = run_plan(air_quality.humidity_corrected_pm25, readings=rows)
    assert_same_rows(
        [row[3:] for row in actual], [(50.0, 6.68), (100.0, 0.0), (None, None)]
    )


def test_rolling_window_excludes_row_exactly_24_hours_old(run_plan):
    before_boundary = hour(24) - timedelta(microseconds=1)
    rows = [
        reading("a", hour(0), 90),
        reading("a", before_boundary, 10),
        *[reading("a", hour(24), 4)] * 2,
    ]
    assert sorted(run_plan(air_quality.rolling_24h_pm25, readings=rows)) == [
        ("a", hour(0), 1, 90, 90),
        ("a", before_boundary, 2, 50, 90),
        ("a", hour(24), 3, 6, 10),
    ]


@pytest.mark.parametrize("max_block_samples", [0, 20, 1000])
def test_rolling_windows_span_blocks_for_sparse_and_dense_stations(
    spark, tmp_path, max_block_samples
):
    start = datetime(1969, 12, 20, tzinfo=UTC)
    rows = [
        reading(station, start + timedelta(hours=n), (37 * n + value_offset) % 101 / 10)
        for station, step in {"busy": 1, None: 2, "quiet": 8, "rare": 25}.items()
        for n in range(0, 24 * 24, step)
        for value_offset in ([0, 0, 1] if n % 5 == 0 else [0])
    ]
    rows += [
        reading("quiet", None, 5),
        reading("quiet", start),
        reading("unsound", start, -225),
    ]
    tables_dir = write_tables(tmp_path, {"readings": rows})
    actual = compute_rolling_24h_stats(
        Inputs(spark, tables_dir).readings(), max_block_samples
    )
    assert_matches_sql(actual, air_quality_sql.ROLLING_24H_PM25, tables_dir)


def test_empty_input_produces_no_rolling_windows(run_plan):
    assert run_plan(air_quality.rolling_24h_pm25) == []


def test_exceedance_episode_requires_three_consecutive_hours(run_plan):
    rows = make_hourly_series("a", [50, 50, 35.4, 50, 50, None, 40, 70, 70], first=17)
    actual = run_plan(air_quality.exceedance_episodes, readings=rows)
    assert actual == [("a", hour(23), hour(25), 3, 60, 70, hour(24))]


def test_interpolates_only_gaps_up_to_six_hours(run_plan):
    rows = make_hourly_series("a", [0, *[None] * 6, 14, *[None] * 7, 3])
    expected = [("a", hour(n), 2.0 * n, 0 < n < 7) for n in range(8)]
    actual = run_plan(air_quality.gap_filled_hourly_pm25, readings=rows)
    assert_same_rows(actual, [*expected, ("a", hour(15), 3.0, False)])


def test_98th_percentile_of_fifty_days_is_second_highest_value(run_plan):
    actual = run_plan(
        air_quality.pm25_period_report, readings=make_complete_days("a", range(1, 51))
    )
    assert len(actual) == 6
    assert ("network", None, None, 50, 25.5, 49, 50, 15) in actual
    assert ("station_month", "a", date(2025, 11, 1), 19, 41, 50, 50, 15) in actual


def test_diurnal_profile_weights_days_equally(run_plan):
    rows = [
        *[reading("a", hour(3), 1)] * 9,
        reading("a", hour(27), 3),
        reading("a", hour(51), 8),
    ]
    actual = run_plan(air_quality.diurnal_profile, readings=rows)
    assert_same_rows(actual, [("a", 3, 3, 4.0, 3.0, 7.0)])


def test_size_bins_are_differences_of_non_increasing_cumulative_counts(run_plan):
    rows = [
        reading(
            "a",
            None,
            **{f"count_{size}_um_a": n for size, n in zip(PARTICLE_SIZES, counts)},
        )
        for counts in ([100, 40, 15, 5, 5, 1], [10, 11, 0, 0, 0, 0], [10, 9, 8, 7, 6])
    ]
    expected_counts = {"0.3": 60, "0.5": 25, "1.0": 10, "2.5": 0, "5.0": 4, "10.0": 1}
    actual = run_plan(air_quality.particle_size_profile, readings=rows)
    assert {row[2:] for row in actual} == {
        (size, 1, n, n / 100) for size, n in expected_counts.items()
    }


def test_haze_quintile_size_rounds_up_and_ignores_ties(run_plan):
    rows = [
        reading("a", hour(24 * n), deciviews_a=v)
        for n, v in enumerate([1, 3, 3, 9, 9, 11])
    ]
    assert run_plan(air_quality.haze_summary, readings=rows) == [
        ("a", 6, 6, 2, 10, None)
    ]


def test_station_ranking_breaks_ties_by_id_and_keeps_top_ten(run_plan):
    rows = [
        row
        for station in "abcdefghijk"
        for row in make_complete_days(station, [9 if station == "k" else 5])
    ]
    station_meta = [{"ord": 0, "station": "k", "name": "Kiln"}]
    actual = sorted(
        run_plan(network.worst_stations_daily, readings=rows, station_meta=station_meta)
    )
    assert actual[0] == (day(1), 1, "k", "Kiln", 9, 11)
    assert "".join(row[3] for row in actual[1:]) == "abcdefghi"
