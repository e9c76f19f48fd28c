"""Tests for sensor health checks, using time series with hand-computed expected results."""

from datetime import timedelta

from motevault.plans import quality
from tests.support import assert_same_rows, day, hour, make_hourly_series, reading


def test_daily_completeness_requires_18_hours_excluding_next_midnight(run_plan):
    edge_cases = [
        reading("b", ts, date=day(1)) for ts in (hour(0), hour(24), hour(24), None)
    ]
    rows = [
        *make_hourly_series("a", [1] * 18),
        *make_hourly_series("b", [1] * 17),
        *edge_cases,
    ]
    assert sorted(run_plan(quality.daily_completeness, readings=rows)) == [
        ("a", day(1), 18, 0, 0, 0, 18, True),
        ("b", day(1), 21, 1, 2, 2, 17, False),
    ]


def test_outage_requires_gap_longer_than_two_hours(run_plan):
    past_threshold = hour(4) + timedelta(microseconds=1)
    rows = [reading("a", ts) for ts in (hour(0), hour(2), past_threshold)]
    rows.append(reading("a", hour(76), sensor="s2"))
    assert sorted(run_plan(quality.reporting_outages, readings=rows)) == [
        ("a", hour(2), past_threshold, 7200, False),
        ("a", past_threshold, hour(76), 72 * 3600 - 1, True),
    ]


def test_sensor_is_suspect_only_if_over_10_percent_of_pairs_disagree(run_plan):
    pairs = [(0, 5), (13, 27), (0, 6), *[(1, 1)] * 6, (1, None)]
    rows = [
        reading(station, None, a, pm2_5_atm_b=b)
        for station, extra_pairs in (("nine", []), ("ten", [(1, 1)]))
        for a, b in pairs + extra_pairs
    ]
    result = sorted(run_plan(quality.channel_agreement, readings=rows))
    assert_same_rows(
        [row[3:] for row in result],
        [(9, 1, 19 / 9, 44 / 9, 25 / 9, 1, True), (10, 1, 2.0, 4.5, 2.5, 1, False)],
    )


def test_stuck_run_requires_six_points_and_six_hours(run_plan):
    series = {
        "stuck": [7, 7, 7, None, 7, 7, 7, 8],
        "five hours": [7] * 6,
        "five points": [7, 7, 7, None, None, 7, 7],
    }
    rows = [
        row
        for item in series.items()
        for row in make_hourly_series(*item, 21, pm2_5_atm_b=None)
    ]
    result = run_plan(quality.stuck_sensor_runs, readings=rows * 2)
    assert result == [("stuck", "s1", "pm2_5_atm_a", hour(21), hour(27), 7, 6)]


def test_spike_must_exceed_both_thresholds_and_have_full_window(run_plan):
    series = {
        "spike": [5, 5, 5, 25.1, 5, 5, 5],
        "twenty above": [5, 5, 5, 25, 5, 5, 5],
        "five deviations": [0, 0, 0, 60, 10, 20, 20],
        "at the edge": [5, 5, 99, 5, 5, 5, 5],
    }
    rows = [
        row for item in series.items() for row in make_hourly_series(*item, first=21)
    ]
    assert run_plan(quality.pm25_spikes, readings=rows) == [
        ("spike", "s1", hour(24), 25.1, 5)
    ]


def test_collocation_consensus_is_median_of_at_least_three_sensors(run_plan):
    series = {"w": [2, 50], "x": [4, 60], "y": [6], "z": [20]}
    rows = [
        row
        for name in series
        for row in make_hourly_series("a", series[name], sensor=name)
    ]
    assert_same_rows(
        [row[1:] for row in run_plan(quality.collocation_comparison, readings=rows)],
        [
            ("w", 1, 2.0, 5.0, 0.4, 3.0),
            ("x", 1, 4.0, 5.0, 0.8, 1.0),
            ("y", 1, 6.0, 5.0, 1.2, 1.0),
            ("z", 1, 20.0, 5.0, 4.0, 15.0),
        ],
    )


def test_regression_against_reference_requires_24_paired_hours(run_plan):
    rows = [
        *make_hourly_series("a", [1, 7] * 12),
        *make_hourly_series("b", [1, 7] * 12),
    ]
    references = [
        {"station": station, "hour_start": hour(n), "reference_pm25": 2 * (n % 2)}
        for station, hours in (("a", 24), ("b", 23))
        for n in range(hours)
    ]
    a, b = sorted(
        run_plan(quality.monitor_comparison, readings=rows, monitor_hours=references)
    )
    assert_same_rows([a], [("a", 24, 4.0, 1.0, 13**0.5, 3.0, 1.0, 1.0)])
    assert (b[1], *b[-3:]) == (23, None, None, None)
