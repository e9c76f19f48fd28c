"""Tests for reports on neighbouring stations, using hand-computed expected results."""

import pytest

from motevault.plans import network
from tests.support import assert_same_rows, hour, make_hourly_series, make_complete_days

KM_PER_TENTH_OF_A_DEGREE = 11.1195


def make_stations_on_meridian(**latitudes: float) -> list[dict]:
    return [
        {"ord": index, "station": station, "latitude": latitude, "longitude": 0.05}
        for index, (station, latitude) in enumerate(latitudes.items())
    ]


def test_lag_correlation_breaks_ties_by_lowest_lag_with_48_paired_hours(run_plan):
    cycle = [1, 5, 2]
    series = {
        "a": cycle * 17,
        "b": cycle * 17,
        "c": (cycle * 17)[:50],
        "d": (cycle * 17)[:50],
    }
    result = run_plan(
        network.neighbour_lag_correlation,
        readings=[row for item in series.items() for row in make_hourly_series(*item)],
        station_meta=make_stations_on_meridian(a=0, b=0.22, c=0.45, d=0.45),
    )
    assert_same_rows(result, [("a", "b", -3, 48, 1.0), ("c", "d", 0, 50, 1.0)])


def test_smoke_events_link_neighbours_transitively_and_split_on_two_hour_gap(run_plan):
    series = {"a": [40], "b": [None, 90], "c": [35.4, None, 50, None, 60], "far": [70]}
    result = run_plan(
        network.smoke_event_clusters,
        readings=[row for item in series.items() for row in make_hourly_series(*item)],
        station_meta=make_stations_on_meridian(a=0, b=0.2, c=0.4, far=-0.23),
    )
    assert sorted(result) == [
        (hour(0), "a", hour(2), 3, 3, 90),
        (hour(0), "far", hour(0), 1, 1, 70),
        (hour(4), "c", hour(4), 1, 1, 60),
    ]


def test_grid_map_weights_stations_by_inverse_squared_distance(run_plan):
    result = run_plan(
        network.pm25_grid_map,
        readings=[*make_complete_days("a", [10]), *make_complete_days("b", [30])],
        station_meta=make_stations_on_meridian(a=0.05, b=0.25),
    )
    cells_by_lat_index = {row[1]: row[3:] for row in result if row[2] == 0}
    far_weight = (2 * KM_PER_TENTH_OF_A_DEGREE) ** -2
    assert sorted(cells_by_lat_index) == list(range(-2, 5))
    assert cells_by_lat_index[-1] == pytest.approx((1, 10))
    assert cells_by_lat_index[0] == pytest.approx(
        (2, (10 + 30 * far_weight) / (1 + far_weight))
    )
    assert cells_by_lat_index[1] == pytest.approx((2, 20))
