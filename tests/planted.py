"""Synthetic sensor network data with known ground truth for model tests.

True PM2.5 follows a diurnal cycle, and sensor bias increases with humidity. A second set of sensors
has one known fault on channel b per day. Some rows are duplicates or have null timestamps or invalid values.
"""

import math
import random
from datetime import timedelta

from motevault.models.faults import VERDICTS
from tests.support import at, day, reading

DAYS = range(1, 11)
HEALTHY_STATIONS = [f"healthy {number}" for number in range(4)]
CHECKED_STATIONS = [f"checked {number}" for number in range(15)]


def make_healthy_network() -> dict[str, list[dict]]:
    rng = random.Random(11)
    readings, monitor_hours = [], []
    for phase, station in enumerate(HEALTHY_STATIONS):
        for hour in range(24 * len(DAYS)):
            timestamp = at("01 00:00") + timedelta(hours=hour)
            true_pm25 = _simulate_true_pm25(rng, hour + 6 * phase)
            humidity = rng.uniform(10, 90)
            measured_pm25 = true_pm25 * (1 + humidity / 80)
            overrides = {
                "sensor": station,
                "pm2_5_atm_b": measured_pm25 * rng.gauss(1, 0.02),
                "pm10_0_atm_a": 1.3 * measured_pm25 * rng.gauss(1, 0.02),
                "humidity_a": rng.choices([humidity, None, 255.0], [96, 2, 2])[0],
            }
            readings.append(reading(station, timestamp, measured_pm25, **overrides))
            reference_pm25 = rng.choices([true_pm25, None, -999.0], [90, 5, 5])[0]
            monitor_hours.append(
                {
                    "station": station,
                    "hour_start": timestamp,
                    "reference_pm25": reference_pm25,
                }
            )
    return {
        "readings": _add_edge_case_rows(rng, readings),
        "monitor_hours": monitor_hours,
    }


def make_faulty_network() -> dict[str, list[dict]]:
    rng = random.Random(12)
    channel_b_simulators = {
        "ok": lambda a: a * rng.gauss(1, 0.03),
        "stuck": lambda a: 17.3,
        "dead": lambda a: 0.0,
        "noisy": lambda a: rng.choice([a, a, rng.uniform(0, 900)]),
        "drift": lambda a: a * rng.gauss(2.5, 0.1),
    }
    readings, checks = [], []
    for offset, sensor in enumerate(CHECKED_STATIONS):
        for day_of_month in DAYS:
            verdict = VERDICTS[(offset + day_of_month) % len(VERDICTS)]
            check = {"sensor": sensor, "date": day(day_of_month), "verdict": verdict}
            checks.append({"check_id": len(checks)} | check)
            for hour in range(24):
                a, timestamp = _simulate_true_pm25(rng, hour), at(
                    f"{day_of_month:02d} {hour:02d}:00"
                )
                b = channel_b_simulators[verdict](a)
                readings.append(
                    reading("yard", timestamp, a, sensor=sensor, pm2_5_atm_b=b)
                )
    return {"readings": _add_edge_case_rows(rng, readings), "field_checks": checks}


def _simulate_true_pm25(rng: random.Random, hour: int) -> float:
    return 15 * math.exp(0.8 * math.sin(hour * math.pi / 12) + rng.gauss(0, 0.05))


def _add_edge_case_rows(rng: random.Random, rows: list[dict]) -> list[dict]:
    overrides = [
        {},
        {"time_stamp": None},
        {"pm2_5_atm_a": -225.0},
        {"pm2_5_atm_b": None},
    ]
    return rows + [
        row | rng.choice(overrides) for row in rng.sample(rows, len(rows) // 25)
    ]
