"""A random synthetic sensor network with coarsely discretised timestamps, values and coordinates.

The low cardinality produces many ties, and time gaps and values often fall exactly on a threshold
or a time bucket boundary.
"""

import random
from datetime import timedelta

from tests.support import (
    at,
    body,
    day,
    object_key,
    page,
    reading,
    record,
    make_response,
)

STATIONS = [f"s{i:02d}" for i in range(40)]
SENSORS = ["1", "2", "3", "4", "5"]
VALUES = [0.0, 5.0, 5.0, 25.0, 35.4, 55.4, 60.0, 60.0, 300.0, None]
STEP_MINUTES = [0, 30, 30, 30, 30, 60, 60, 60, 60, 90, 120, 150]
LONG_STEP_MINUTES = [420, 480, 1440]


def network(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    readings = [row for station in STATIONS for row in _make_readings(rng, station)]

    def sample_day():
        return day(rng.randrange(1, 17))

    def make_station_meta(ordinal: int) -> dict:
        coordinates = {
            "latitude": rng.randrange(8) / 8,
            "longitude": rng.randrange(8) / 8,
        }
        return {"ord": ordinal, "station": rng.choice(STATIONS)} | coordinates

    def make_request(request_id: int) -> dict:
        return {
            "request_id": request_id,
            "station": rng.choice(STATIONS[:4]),
            "start_date": rng.choice([None, day(1), day(3)]),
            "sort_column": rng.choice([None, "pm2_5_atm_a", "pm2_5_atm_b"]),
            "sort_desc": rng.random() < 0.5,
            "page_index": rng.randrange(3),
        }

    def make_registry_page(page_no: int) -> dict:
        entries = (
            (rng.choice(STATIONS), rng.choice(SENSORS), sample_day()) for _ in range(30)
        )
        return page(page_no, *(record(*entry) for entry in entries))

    keys = [
        object_key(rng.choice(STATIONS), sample_day(), f"{n}.parquet")
        for n in range(500)
    ]
    return {
        "readings": readings,
        "history_responses": [
            _make_refetch_response(rng, i, readings) for i in range(150)
        ],
        "registry_pages": [make_registry_page(i) for i in range(4)],
        "station_meta": [make_station_meta(i) for i in range(100)],
        "archive_objects": [
            {"object_key": key, "size_bytes": 1, "last_modified": at("08 00:00")}
            for key in keys
        ],
        "explorer_requests": [make_request(i) for i in range(60)],
        "monitor_hours": [
            {"station": station, "hour_start": at("02 00:30"), "reference_pm25": 1.0}
            for station in rng.sample(STATIONS, 3)
        ],
    }


def _make_readings(rng: random.Random, station: str) -> list[dict]:
    rows = []
    for sensor in rng.sample(SENSORS, rng.choice([1, 1, 1, 2, 4])):
        timestamp = at("01 00:00") + timedelta(hours=rng.randrange(48))
        value = 5.0
        for _ in range(120):
            steps = LONG_STEP_MINUTES if rng.random() < 0.02 else STEP_MINUTES
            timestamp += timedelta(minutes=rng.choice(steps))
            value = rng.choice(VALUES) if rng.random() < 0.3 else value
            rows.append(reading(station, timestamp, value, sensor=sensor))
            if rng.random() < 0.1:
                rows[-1]["pm2_5_atm_b"] = rng.choice(VALUES)
    return rows


def _make_refetch_response(
    rng: random.Random, response_id: int, readings: list[dict]
) -> dict:
    """Simulate refetching a stored sensor-day, with some samples dropped, shifted or modified."""
    key_columns = ("station", "date", "sensor")
    sampled_row = rng.choice(readings)
    samples = [
        [
            int(row["time_stamp"].timestamp()) + rng.choice([0, 0, 0, 1800]),
            row["pm2_5_atm_a"],
            rng.choice([row["pm2_5_atm_b"], 1.0]),
        ]
        for row in readings
        if all(row[key] == sampled_row[key] for key in key_columns)
        and rng.random() < 0.8
    ]
    payload = body(samples, ["time_stamp", "pm2_5_atm_a", "pm2_5_atm_b"])
    overrides = {"sensor": sampled_row["sensor"], "status": rng.choice([200, 200, 429])}
    return make_response(
        response_id, sampled_row["station"], sampled_row["date"], payload, **overrides
    )
