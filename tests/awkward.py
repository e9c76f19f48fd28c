"""A small synthetic sensor network that covers as many edge cases as possible.

Includes IDs that need escaping or differ only in case; stations that are co-located, near a pole or
on either side of the date line; values and time gaps exactly on thresholds; and rows that are
duplicated, assigned to the wrong date partition or missing a timestamp.
"""

import io
import json
import math
import random
from collections.abc import Mapping, Sequence
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from motevault.schema import MEASURES
from tests.support import (
    at,
    body,
    day,
    object_key,
    page,
    reading,
    record,
    make_response,
    to_epoch_seconds,
)

POSITIONS = {
    "007": (45.0, -110.0),
    "7": (45.0, -110.0),
    "Ab": (45.0, -110.0),
    "ab": (45.05, -110.1),
    "testyard": (45.2, -110.0),
    " pad ded ": (45.41, -110.0),
    "Ünï=50%": (45.62, -110.02),
    "east": (-17.0, 179.95),
    "west": (-17.02, -179.96),
    "pole": (89.97, 12.0),
    "swapped": (-110.0, 45.0),
    "nowhere": (None, 3.0),
}
EDGE_CASE_NUMBERS = (
    1.005,
    0.125,
    -0.001,
    -0.0,
    0.995,
    99.999,
    2.675,
    1234.5,
    -225,
    255,
    1e15,
    0.005,
)
FIRST_HOUR = at("04 00:00")
HOURS = 120

# Synthetic malformed response bodies, mapped to their expected verdicts.
MALFORMED_BODIES = {
    None: "bad_json",
    "": "bad_json",
    "null": "bad_json",
    "<html>Back soon</html>": "bad_json",
    '{"fields": ["time_stamp"], "data": [[1], [2': "bad_json",
    '{"fields": ["time_stamp"]} trailing': "bad_json",
    '{"fields": ["time_stamp"]}, {}': "bad_json",
    '[{"fields": ["time_stamp"]}]': "bad_json",
    "{'fields': ['time_stamp']}": "bad_json",
    '{"fields": ["time_stamp"], "data": [[1]]}], "x": [1': "bad_json",
    '{"fields": ["time_stamp"], "data": [[1]]}], "closed": true} junk': "bad_json",
    '{"fields": ["time_stamp"], "data": [[1]]}, {}]}': "bad_json",
    "{}": "bad_header",
    '{"fields": {"a": 1, "a": 2}}': "bad_header",
    '{"fields": "time_stamp"}': "bad_header",
    '{"fields": ["Time_Stamp"], "data": []}': "bad_header",
    '{"fields": ["time_stamp", 7], "data": []}': "bad_header",
    '{"fields": ["time_stamp", null], "data": []}': "bad_header",
    '{"fields": ["time_stamp", "voc_a", "voc_a"], "data": [["x"]]}': "bad_header",
    '{"fields": ["time_stamp"], "data": {}}': "bad_rows",
    '{"fields": ["time_stamp"], "data": "[[1]]"}': "bad_rows",
    '{"fields": ["time_stamp"], "data": [1]}': "bad_rows",
    '{"fields": ["time_stamp"], "data": [[1], null]}': "bad_rows",
    '{"fields": ["time_stamp"], "data": [[1.5]]}': "bad_rows",
    '{"fields": ["voc_a", "time_stamp"], "data": [[1, 2], [3]]}': "bad_rows",
    '{"fields": ["time_stamp", "voc_a"], "data": [[1, 2, 3]]}': "bad_rows",
    '{"fields": ["time_stamp", "voc_a"], "data": [[1, "2"]]}': "bad_rows",
    '{"fields": ["time_stamp", "voc_a"], "data": [[1, "NaN"]]}': "bad_rows",
    '{"fields": ["time_stamp", "voc_a"], "data": [[1, true]]}': "bad_rows",
}


def network() -> dict[str, list[dict]]:
    rng = random.Random(7)
    return {
        "readings": _make_regular_readings(rng) + _make_edge_case_readings(),
        "history_responses": _make_responses(),
        "registry_pages": _make_registry_pages(),
        "station_meta": _metadata(),
        "archive_objects": _make_archive_objects(rng),
        "legacy_files": legacy_files(),
        "explorer_requests": _make_requests(rng),
        "monitor_hours": _make_monitor_hours(rng),
        "field_checks": _make_field_checks(),
        "variable_catalog": _make_catalog(),
    }


def to_parquet_bytes(columns: Mapping[str, Sequence | pa.Array]) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer)
    return buffer.getvalue()


def legacy_files() -> list[dict]:
    """Return three readable files with different schemas and four files that yield no rows."""
    timestamp_ns = pa.timestamp("ns", "UTC")
    first_columns = {
        "station": ["wrong", "wrong"],
        "sensor": [7, 7],
        "time_stamp": pa.array(
            [to_epoch_seconds("07 00:00") * 10**9 + 1999, None], timestamp_ns
        ),
        "humidity_a": [30, 31],
        "pm2_5_atm_b": pa.nulls(2),
        "voc_b": pa.nulls(2),
        "signal": [1, 2],
    }
    second_columns = {
        "pm2_5_atm_b": [1.5, 1.5, None],
        "humidity_a": [40.5, 40.5, 41.0],
        "time_stamp": [at("07 12:00"), at("07 12:00"), at("08 00:00")],
        "sensor": ["08", "08", "08"],
    }
    third_columns = {
        "sensor": ["9"],
        "time_stamp": pa.array([at("07 23:59:59")], timestamp_ns),
        "voc_a": pa.array([None], pa.float64()),
    }
    valid_bytes = to_parquet_bytes(second_columns)
    contents = {
        object_key("007", day(6)): to_parquet_bytes(first_columns),
        object_key("007", day(7)): valid_bytes,
        object_key("old", day(9)): to_parquet_bytes(third_columns),
        object_key("old", day(10)): b"",
        object_key("old", day(11)): valid_bytes[:-20],
        object_key("old", day(12)): valid_bytes[:4] + bytes(80) + valid_bytes[84:],
        "air-quality/exports/all.parquet": valid_bytes,
    }
    return [
        {"object_key": key, "content": content} for key, content in contents.items()
    ]


def _make_regular_readings(rng: random.Random) -> list[dict]:
    rows = []
    for station_idx, station in enumerate(POSITIONS):
        sensors = (
            ["s1", "s2", "s3", "s4"]
            if station == "testyard"
            else [f"s{station_idx + 10}"]
        )
        for sensor in sensors:
            for hour in range(HOURS):
                if (
                    rng.random() < 0.08
                    or 30 + station_idx <= hour < 30 + 2 * station_idx
                ):
                    continue
                jitter = timedelta(microseconds=rng.randrange(36 * 10**8))
                timestamp = FIRST_HOUR + timedelta(hours=hour) + jitter
                baseline = 35 + 33 * math.sin((hour - station_idx % 3) / 7)
                values = {name: round(rng.uniform(0, 110), 1) for name in MEASURES[:20]}
                counts = (900, 300, 60, rng.randrange(70), 4, 1)
                values |= dict(zip(MEASURES[20::2], counts, strict=True))
                values[rng.choice(MEASURES)] = rng.choice(
                    (None, *EDGE_CASE_NUMBERS[:-2])
                )
                for channel in ("pm2_5_atm_a", "pm2_5_atm_b"):
                    pm25 = round(baseline + rng.uniform(0, 4), 1)
                    values[channel] = rng.choices(
                        (pm25, None, 2000.0, 400.0), (94, 2, 2, 2)
                    )[0]
                row = reading(station, timestamp, sensor=sensor) | values
                rows += [row] * rng.choices((1, 2), (95, 5))[0]
                if rng.random() < 0.03:
                    rows.append(
                        row | {"date": day(9), "voc_a": None, "humidity_a": 99.0}
                    )
                if rng.random() < 0.02:
                    rows.append(row | {"time_stamp": None})
    return rows


def _make_edge_case_readings() -> list[dict]:
    def make_series(
        station: str, start: str, step_minutes: float, values: Sequence, **overrides
    ) -> list[dict]:
        return [
            reading(
                station,
                at(start) + timedelta(minutes=step_minutes * step),
                value,
                **overrides,
            )
            for step, value in enumerate(values)
        ]

    return [
        *make_series(
            "stuck", "04 20:00", 60, [1, *[5] * 7, 6, *[5] * 6, 7, *[0] * 60, 1, 0]
        ),
        *make_series("stuck", "08 20:00", 120, [2, 2, 2, None, 2, 2, 2, 3, 3, 3, 3, 3]),
        *make_series(
            "sparse", "01 00:00", 900, [5, 6, 5, 90, 6, 5, 7, 26, 6, 6, 6, 95, 5, 5]
        ),
        *make_series(
            "spiky", "04 21:00", 30, [5, 5, 5, 5, 5, 80, 5, 81, 5, 5, 5, 5, 25, 5, 5, 5]
        ),
        *make_series("pauses", "05 00:00", 120, [60, 60, 60]),
        *make_series("pauses", "05 06:00:00.000001", 90, [60, 60, 60], sensor="s2"),
        *make_series(
            "pauses", "05 14:00", 89.99, [60, 55.4, 55.5, 70, 60, 60], sensor="s2"
        ),
        *make_series(
            "exact", "05 00:00", 60, [35.4] * 24 + [9.05] * 18 + [None] * 6 + [400] * 24
        ),
        *make_series("zero", "05 00:00", 60, [0] * 60),
        *make_series("a/b", "07 23:00", 60, [1, 2], date=day(7)),
        *make_series("", "07 00:00", 1, [3]),
        *(reading("ab", at("08 01:00"), 1, voc_b=value) for value in EDGE_CASE_NUMBERS),
        reading("testyard", at("07 00:00"), 1, date=day(6)),
        reading("testyard", at("08 00:00"), 1, date=day(7)),
        reading("blank", at("07 01:00")),
        reading("untimed", None, 4),
    ]


def _make_responses() -> list[dict]:
    def make_body(day_number: int, base_value: float) -> str:
        start = to_epoch_seconds(f"{day_number:02d} 00:00")
        timestamps = [start + 600, start, None, start + 600, start + 86400, start - 1]
        return body(
            [
                [timestamp, base_value + step]
                for step, timestamp in enumerate(timestamps)
            ]
        )

    reordered_body = body(
        [[1.5, -60, to_epoch_seconds("13 01:00")]], ["voc_b", "rssi", "time_stamp"]
    )
    api_calls = [
        ("007", 12, make_body(12, 1), {}),
        ("007", 12, make_body(12, 10), {}),
        ("007", 13, reordered_body, {}),
        ("007", 14, make_body(14, 20), {}),
        ("007", 14, '{"error": "busy"}', {"status": 503}),
        ("007", 14, make_body(14, 30), {"sensor": "s2"}),
        ("007", 11, body([]), {}),
        ("007", 11, make_body(11, 40), {"sensor": "s2"}),
        (
            "007",
            10,
            json.dumps({"fields": ["time_stamp"], "data": None, "note": "ü"}),
            {},
        ),
        ("other", 3, make_body(3, 50), {"sensor": "s2", "received_at": at("04 00:00")}),
        (
            "ab",
            13,
            make_body(13, 60),
            {"sensor": "5", "received_at": at("13 23:59:59")},
        ),
        ("ab", 14, make_body(14, 70), {"sensor": "5", "status": None}),
        ("ab", 15, make_body(15, 80), {"sensor": "5"}),
        ("testyard", 7, make_body(7, 90), {}),
        ("testyard", 7, make_body(7, 100), {}),
        ("testyard", 7, body([]), {}),
        *(("testyard", 6, payload, {"sensor": "s9"}) for payload in MALFORMED_BODIES),
        ("007", 12, make_body(12, 110), {"sensor": "s2"}),
        ("7", 12, make_body(12, 120), {}),
    ]
    return [
        make_response(i, station, day(requested_day), payload, **overrides)
        for i, (station, requested_day, payload, overrides) in enumerate(api_calls)
    ]


def _make_registry_pages() -> list[dict]:
    return [
        page(
            10,
            record("007", "s2", day(1)),
            record("ab", "5", day(9)),
            record("late", 6, day(15)),
        ),
        page(
            2,
            record("007", "s1", day(4)),
            record("ab", "s3", "soon"),
            record("ab", 5, day(9)),
            record("Ünï=50%", "s1", day(12)),
            record(" pad ded ", "s1", day(13)),
            record("never", "s7", "2025-09-29"),
            record("east", "", day(1)),
            record("", "s8", day(1)),
            record("pole", "s19", "2025-02-30"),
            record("pole", "s19", "2025-10-4"),
            record("testyard", "s2", day(6)),
            record("testyard", "s3", day(6)),
            record("testyard", "s1", day(8)),
            {"fields": {"Station ID": [], "Registration ID": 1}},
            {"fields": {"Station ID": ["Ab", "west"]}},
            {"id": "no fields"},
        ),
        {"page_no": 3, "body": "{}"},
        {"page_no": 4, "body": page(4, record("cut", "s1", day(1)))["body"][:-2]},
        {"page_no": 5, "body": page(5, record("tail", "s1", day(1)))["body"] + "}"},
        {"page_no": 6, "body": "[]"},
    ]


def _metadata() -> list[dict]:
    names = ["Plain", None, "", "  ", 'Say "hi" <b>&\\\n', "Fjäll 山"]
    entries = [("007", "Old", 1.0, 2.0, 3.0), ("nowhere", "Wiped", 45.0, -110.0, 9.0)]
    entries += [
        (station, names[i % len(names)], lat, lon, None if i == 3 else 100.0 * i)
        for i, (station, (lat, lon)) in enumerate(POSITIONS.items())
    ]
    entries += [("", "No id", 45.0, -110.0, 1.0), (None, "No id", 45.0, -110.0, 1.0)]
    entries += [
        ("weather only", "W", 0.0, 0.0, None),
        ("weather only", "W", -0.0, 0.0, 5.0),
    ]
    columns = ("station", "name", "latitude", "longitude", "elevation")
    return [
        {"ord": i} | dict(zip(columns, entry, strict=True))
        for i, entry in enumerate(entries)
    ]


def _make_archive_objects(rng: random.Random) -> list[dict]:
    keys = [
        object_key(station, day(day_number))
        for station in POSITIONS
        for day_number in (1, 2, 4, 5, 6, 7, 8, 9)
        if rng.random() < 0.9
    ]
    keys += [
        object_key("007", day(5), "second.parquet"),
        object_key("007", day(12), "_SUCCESS"),
        object_key("007", day(13), "UPPER.PARQUET"),
        object_key("007", "2025-02-30"),
        object_key("007", "2025-10-3"),
        object_key("testyard", day(20)),
        f"_staging/{object_key('orphan', day(2))}",
        "air-quality/exports/007.parquet",
    ]
    return [
        {
            "object_key": key,
            "size_bytes": rng.choice((0, 10, 20, 30, 40)),
            "last_modified": at("06 00:00") + timedelta(hours=12 * rng.randrange(8)),
        }
        for key in keys
    ]


def _make_requests(rng: random.Random) -> list[dict]:
    search_texts = [
        None,
        "",
        " \t",
        "AB",
        "1.00 0",
        "-0.00",
        "10-07\n14:",
        "üNÏ %",
        "1_%",
        ".50 s1",
    ]
    return [
        {
            "request_id": request_id,
            "station": rng.choice(
                ["testyard", "ab", "ab", "Ünï=50%", "007", "AB", None]
            ),
            "start_date": rng.choice([None, None, day(1), day(7), day(9)]),
            "end_date": rng.choice([None, None, day(2), day(7), day(30)]),
            "variable_name": rng.choice(
                [None, "voc_b", "humidity_a", "VOC_B", "sensor"]
            ),
            "search_text": rng.choice(search_texts),
            "sort_column": rng.choice(
                [None, "time_stamp", "sensor", "voc_a", MEASURES[-1]]
            ),
            "sort_desc": rng.choice([None, True, False]),
            "page_index": rng.choice([None, -1, 0, 1, 2, 2**31 - 1]),
        }
        for request_id in range(120)
    ]


def _make_monitor_hours(rng: random.Random) -> list[dict]:
    hours_by_station = {"007": HOURS, "ab": HOURS, "zero": HOURS, "nowhere": 10}
    rows = [
        {
            "station": station,
            "hour_start": FIRST_HOUR
            + timedelta(hours=hour, minutes=rng.choice((0, 0, 0, 30))),
            "reference_pm25": rng.choices(
                (rng.uniform(0, 50), None, -999.0), (18, 1, 1)
            )[0],
        }
        for station, n_hours in hours_by_station.items()
        for hour in range(n_hours)
    ]
    invalid_row = {"station": "east", "hour_start": FIRST_HOUR, "reference_pm25": -0.5}
    return [*rows, *rows[:5], invalid_row]


def _make_field_checks() -> list[dict]:
    verdicts = [
        (5, "ok"),
        (6, "dead"),
        (7, "stuck"),
        (7, "noisy"),
        (7, "OK"),
        (8, None),
    ]
    return [
        {
            "check_id": check_id,
            "sensor": "s1",
            "date": day(day_number),
            "verdict": verdict,
        }
        for check_id, (day_number, verdict) in enumerate(verdicts)
    ]


def _make_catalog() -> list[dict]:
    names = [name for name in MEASURES if name != "pressure_b"] + ["wind", "VOC_A"]
    return [
        {
            "variable_name": name,
            "label": f"Label of {name}",
            "charted": i % 8 == 0 or name not in MEASURES,
            "min_valid": float(i % 2),
            "max_valid": 900.0 if name.startswith(("pm", "count")) else 100.0,
        }
        for i, name in enumerate(names)
    ]
