"""Check spatial joins and graph searches against brute-force results."""

import math
import random

import pytest

from motevault.operators import network, spatial
from motevault.operators.averages import hourly_pm25
from motevault.operators.graph import find_connected_components
from motevault.plans import network_sql
from motevault.plans.inputs import Inputs
from motevault.schema import INVENTORY
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    day,
    make_df,
    reading,
    collect_rows,
    measure_shuffle_writes,
)

POSITIONS_SCHEMA = "station string, lat double, lon double"


def distance(point1: tuple, point2: tuple) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (*point1, *point2))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(math.sqrt(min(1, math.sin((lat2 - lat1) / 2) ** 2 + lon_term)))
    )


def make_positions_df(spark, positions: dict[str, tuple]):
    rows = [
        {"station": station, "lat": lat, "lon": lon}
        for station, (lat, lon) in positions.items()
    ]
    return make_df(spark, rows, POSITIONS_SCHEMA)


def make_inventory_df(spark, stations):
    return make_df(
        spark, [{"station": station, "date": day(1)} for station in stations], INVENTORY
    )


@pytest.fixture(scope="module")
def places() -> dict[str, tuple]:
    """Return densely clustered, co-located, polar, antimeridian and remote station positions."""
    rng = random.Random(3)
    points = [
        *((rng.gauss(45, 0.05), rng.gauss(-110, 0.05)) for _ in range(200)),
        *[(45.3, -110.0)] * 20,
        *((rng.uniform(89.7, 90), rng.uniform(-180, 180)) for _ in range(15)),
        *(
            (rng.uniform(0, 0.3), sign * rng.uniform(179.8, 180))
            for sign in [-1, 1] * 8
        ),
        *((rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(15)),
        (-45.0, 70.0),
    ]
    return {f"s{index:03d}": point for index, point in enumerate(points)}


def test_radius_join_returns_each_pair_once_with_sharded_grid_cells(spark, places):
    points_df = make_positions_df(spark, places)
    pairs_df = spatial.join_within_radius(
        points_df, points_df.toDF("other", "lat", "lon"), 25, shard_size=10
    )
    assert_same_rows(
        collect_rows(pairs_df, "station", "other"),
        [
            (a, b)
            for a in places
            for b in places
            if distance(places[a], places[b]) <= 25
        ],
    )


def test_nearest_stations_are_exact_at_any_distance(spark, places):
    archived = list(places)[:230:2]
    expected = []
    for station, point in places.items():
        candidates = [
            (distance(point, places[other]), other)
            for other in archived
            if other != station
        ]
        candidates.sort(key=lambda pair: (round(pair[0], 6), pair[1]))
        expected += [
            (station, rank, other, km)
            for rank, (km, other) in enumerate(candidates[:3], 1)
        ]
    nearest_df = network.nearest_stations(
        make_positions_df(spark, places), make_inventory_df(spark, archived)
    )
    assert_same_rows(collect_rows(nearest_df), expected)


def test_nearest_neighbour_search_prunes_most_pairs(spark, places):
    sites_df = make_positions_df(spark, places).select("lat", "lon").distinct()
    assert (
        spatial.find_nearest_candidates(sites_df, sites_df, 2, leaf_size=8).count()
        < len(places) ** 2 / 8
    )


@pytest.mark.parametrize("max_packed_pool", [0, 5])
def test_medians_for_oversized_neighbour_pools_match_reference_sql(
    spark, awkward_tables, max_packed_pool
):
    inputs = Inputs(spark, awkward_tables)
    result_df = network.neighbour_check(
        inputs.hourly_pm25(), inputs.positions(), max_packed_pool=max_packed_pool
    )
    assert_matches_sql(result_df, network_sql.NEIGHBOUR_CHECK, awkward_tables)


def test_small_neighbour_pools_shuffle_once_at_station_day_grain(spark):
    hourly_df = spark.range(4 * 48).selectExpr(
        "string(id % 4) AS station",
        "timestamp_seconds(id div 4 * 3600) AS hour_start",
        "double(id) AS pm25",
    )
    positions_df = make_positions_df(spark, {str(n): (45.0, n / 100) for n in range(4)})
    result_df = network.neighbour_check(hourly_df, positions_df)
    assert measure_shuffle_writes(result_df) == [4 * 4 * 2]
    assert result_df._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1


def test_neighbour_check_handles_shared_sites_duplicates_gaps_and_null_keys(spark):
    positions = {
        "a": (0.0, 0.0),
        "b": (-0.0, 0.0),
        "c": (0.0, 0.1),
        "d": (0.1, 0.0),
        "e": (0.0, 0.0),
    }
    samples = [("a", 1), ("a", 1), ("a", 4), ("b", 4), ("c", 6), ("d", 90), ("e", None)]
    rows = [
        *(
            reading(station, at("01 23:10"), pm25)
            for station, pm25 in [*samples, (None, 7), ("lost", 7)]
        ),
        *(reading(station, at("02 00:10"), 5) for station in "abe"),
        reading("e", at("01 22:10"), 5),
        reading("e", at("01 23:10"), 5) | {"time_stamp": None},
    ]
    positions_df = make_positions_df(
        spark, positions | {None: (0.0, 0.0), "silent": (0.0, 0.0)}
    )
    result_df = network.neighbour_check(
        hourly_pm25(make_df(spark, rows, "readings")), positions_df
    )
    assert sorted(collect_rows(result_df)) == [
        ("a", at("01 23:00"), 2.0, 3, 6.0, False),
        ("b", at("01 23:00"), 4.0, 3, 6.0, False),
        ("c", at("01 23:00"), 6.0, 3, 4.0, False),
        ("d", at("01 23:00"), 90.0, 3, 4.0, True),
    ]


def test_calibration_chain_traverses_only_archived_stations(spark):
    positions = {f"s{index}": (0.0, 0.2 * index) for index in range(8)}
    monitors = [
        {"station": station, "hour_start": at("01 00:00"), "reference_pm25": 1.0}
        for station in ("s0", "s4")
    ]
    chain_df = network.calibration_chain(
        make_inventory_df(spark, set(positions) - {"s6"}),
        make_positions_df(spark, positions),
        make_df(spark, monitors, "monitor_hours"),
    )
    assert sorted(collect_rows(chain_df)) == [
        ("s0", 0, "s0"),
        ("s1", 1, "s0"),
        ("s2", 2, "s0"),
        ("s3", 1, "s4"),
        ("s4", 0, "s4"),
        ("s5", 1, "s4"),
        ("s7", None, None),
    ]


def test_connected_components_of_long_path_star_and_pair(spark):
    edges = [
        *((n, n + 1) for n in range(99)),
        *((100, n) for n in range(101, 200)),
        (200, 201),
    ]
    rows = [
        {"source": source, "target": target} for source, target in [*edges, (300, 300)]
    ]
    labels = collect_rows(
        find_connected_components(make_df(spark, rows, "source bigint, target bigint"))
    )
    assert sorted(node for node, _ in labels) == list(range(202))
    assert all(node // 100 == component // 100 for node, component in labels)
    assert len({component for _, component in labels}) == 3
