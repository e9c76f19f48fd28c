import io
import re
from datetime import date

import pandas as pd
import pyarrow as pa
import pytest

from motevault.jobs import migration
from motevault.plans import explorer
from tests.awkward import legacy_files, to_parquet_bytes
from tests.support import at, day, make_df, object_key, collect_rows

COLUMNS = ("station", "date", "sensor", "time_stamp", "humidity_a", "pm2_5_atm_b")
ALL_ROWS = [
    ("007", day(6), "7", at("07 00:00:00.000001"), 30.0, None),
    ("007", day(7), "08", at("07 12:00"), 40.5, 1.5),
    ("007", day(7), "08", at("07 12:00"), 40.5, 1.5),
    ("old", day(9), "9", at("07 23:59:59"), None, None),
    ("007", day(7), "08", at("08 00:00"), 41.0, None),
    ("007", day(6), "7", None, 31.0, None),
]


def test_explore_sorts_legacy_readings_by_timestamp(spark, awkward_tables):
    result_df = explorer.explore_legacy_readings(spark, awkward_tables, end=day(7))
    assert collect_rows(result_df, "time_stamp", "humidity_a") == [
        ("2025-10-07 00:00:00", 30.0),
        ("2025-10-07 12:00:00", 40.5),
        ("2025-10-07 12:00:00", 40.5),
        ("2025-10-08 00:00:00", 41.0),
        (None, 31.0),
    ]


def test_explore_logs_corrupt_file_and_raises_in_strict_mode(spark, caplog):
    # The corrupt file is synthetic test data.
    contents = {1: to_parquet_bytes({"voc_a": [1.0]}), 2: b"cut"}
    rows = [
        {"object_key": object_key("a", day(n)), "content": c}
        for n, c in contents.items()
    ]
    files_df = make_df(spark, rows, "legacy_files")
    assert collect_rows(migration.explore_files(files_df), "voc_a") == [(1.0,)]
    assert object_key("a", day(2)) in caplog.text
    with pytest.raises(migration.UnreadableFileError):
        migration.explore_files(files_df, strict=True)
