import pytest

from motevault.jobs.incremental import DailySummary, StationDirectory, refresh_inventory
from tests.support import (
    at,
    get_parquet_mtimes,
    day,
    make_df,
    object_key,
    reading,
    collect_rows,
)

SCHEMA = "key string, value int"


def pairs(spark, **values):
    return make_df(
        spark, [{"key": key, "value": value} for key, value in values.items()], SCHEMA
    )


def test_station_directory_loads_are_order_independent_and_idempotent(spark, tmp_path):
    old_records = [
        {"ord": 1, "station": "a", "name": "Old", "latitude": 1.0, "longitude": 2.0}
    ]
    new_records = [{"ord": 2, "station": "a", "latitude": 1.0, "longitude": 3.0}]
    directory = StationDirectory(spark, str(tmp_path))
    for records, load_id in [
        (new_records, "new"),
        (old_records, "old"),
        (new_records, "new"),
    ]:
        directory.apply(make_df(spark, records, "station_meta"), load_id)
    assert collect_rows(directory.read()) == [("a", 2, None, 1.0, 3.0, None, 2, True)]


def test_daily_summary_counts_replayed_load_once(spark, tmp_path):
    summary = DailySummary(spark, str(tmp_path))
    for value, load_id in [(10, "first"), (20, "second"), (20, "second")]:
        summary.apply(
            make_df(spark, [reading("a", at("01 05:00"), value)], "readings"), load_id
        )
    assert collect_rows(summary.effect_of("second")) == [
        ("a", day(1), 2, 15.0, 10.0, 20.0, "updated")
    ]


def test_refresh_inventory_skips_write_for_unchanged_objects(spark, tmp_path):
    objects_df = make_df(
        spark, [{"object_key": object_key("a", day(1))}], "archive_objects"
    )
    assert collect_rows(
        refresh_inventory(objects_df, f"{tmp_path}/days"), "change_kind"
    ) == [("added",)]
    mtimes_before = get_parquet_mtimes(tmp_path)
    rerun_df = refresh_inventory(objects_df, f"{tmp_path}/days")
    assert collect_rows(rerun_df, "change_kind") == [("unchanged",)]
    assert get_parquet_mtimes(tmp_path) == mtimes_before
