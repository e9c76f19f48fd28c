"""Column names and schemas for the tables that the library reads and writes."""

# Measured quantities, in storage order. Each quantity is reported on two channels, a and b.
QUANTITIES = (
    "humidity",
    "temperature",
    "pressure",
    "voc",
    "pm1_0_atm",
    "pm2_5_atm",
    "pm10_0_atm",
    "scattering_coefficient",
    "deciviews",
    "visual_range",
    "count_0_3_um",
    "count_0_5_um",
    "count_1_0_um",
    "count_2_5_um",
    "count_5_0_um",
    "count_10_0_um",
)

# Dotted aliases for particle-size quantities, used by some history services and legacy archives.
_DOTTED_QUANTITIES = {
    "pm1_0_atm": "pm1.0_atm",
    "pm2_5_atm": "pm2.5_atm",
    "pm10_0_atm": "pm10.0_atm",
    "count_0_3_um": "0.3_um_count",
    "count_0_5_um": "0.5_um_count",
    "count_1_0_um": "1.0_um_count",
    "count_2_5_um": "2.5_um_count",
    "count_5_0_um": "5.0_um_count",
    "count_10_0_um": "10.0_um_count",
}

CHANNELS = ("a", "b")
MEASURES = tuple(
    f"{quantity}_{channel}" for quantity in QUANTITIES for channel in CHANNELS
)

# Pass these as ``source_names`` to read a source that uses dotted column names.
DOTTED_MEASURES = tuple(
    f"{_DOTTED_QUANTITIES.get(quantity, quantity)}_{channel}"
    for quantity in QUANTITIES
    for channel in CHANNELS
)

STATION_DAY = ["station", "date"]
READING_KEYS = ["station", "date", "sensor", "time_stamp"]
READING_COLUMNS = [*READING_KEYS, *MEASURES]
RESPONSE_COLUMNS = [
    "response_id",
    "station",
    "date",
    "sensor",
    "received_at",
    "status",
    "body",
]

READINGS_SCHEMA = (
    "station string, date date, sensor string, time_stamp timestamp, "
    + ", ".join(f"{measure} double" for measure in MEASURES)
)
HISTORY_RESPONSES = (
    "response_id bigint, station string, date date, sensor string, received_at timestamp, "
    "status int, body string"
)
STATION_META = "ord bigint, station string, name string, latitude double, longitude double, elevation double"
ARCHIVE_OBJECTS = "object_key string, size_bytes bigint, last_modified timestamp"
MONITOR_HOURS = "station string, hour_start timestamp, reference_pm25 double"
INVENTORY = "station string, date date"

INPUT_TABLES = {
    "readings": READINGS_SCHEMA,
    "history_responses": HISTORY_RESPONSES,
    "registry_pages": "page_no bigint, body string",
    "station_meta": STATION_META,
    "archive_objects": ARCHIVE_OBJECTS,
    "legacy_files": "object_key string, content binary",
    "explorer_requests": (
        "request_id bigint, station string, start_date date, end_date date, variable_name string, "
        "search_text string, sort_column string, sort_desc boolean, page_index int"
    ),
    "monitor_hours": MONITOR_HOURS,
    "field_checks": "check_id bigint, sensor string, date date, verdict string",
    "terrain_cells": "cell_id bigint, latitude double, longitude double, elevation double",
    "variable_catalog": (
        "variable_name string, label string, charted boolean, min_valid double, max_valid double"
    ),
}
