from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from motevault.jobs import compaction
from motevault.plans.inputs import Inputs
from motevault.schema import DOTTED_MEASURES
from motevault.sources.daily_files import write_daily_files
from tests.support import (
    assert_same_rows,
    at,
    get_parquet_mtimes,
    day,
    make_df,
    reading,
    collect_rows,
)


def assert_sorted(file: str, *leading_columns: str) -> None:
    rows = pq.ParquetFile(file).read([*leading_columns, "time_stamp"]).to_pylist()
    sort_keys = [
        (*(row[name] for name in leading_columns), row["time_stamp"] or at("31 00:00"))
        for row in rows
    ]
    assert sort_keys == sorted(sort_keys)


def test_compaction_builds_large_files_from_sorted_runs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(compaction, "_ROWS_PER_RUN", 50)
    rows = [
        reading(f"s{n % 7}", at(f"01 {n % 24:02}:{n % 59:02}"), n) for n in range(1200)
    ]
    readings = make_df(spark, rows, "readings").withColumns(
        {
            "date": F.expr("date - int(pm2_5_atm_a % 2)"),
            "time_stamp": F.expr("if(pm2_5_atm_a % 50 = 0, NULL, time_stamp)"),
        }
    )
    compaction.compact_monthly(readings, str(tmp_path))

    compacted_df = compaction.scan_compacted(spark, str(tmp_path))
    assert_same_rows(
        collect_rows(compacted_df, *readings.columns), collect_rows(readings)
    )
    assert compacted_df.filter("month_start != trunc(date, 'month')").isEmpty()
    assert len(get_parquet_mtimes(tmp_path)) in (8, 9)
    for file in get_parquet_mtimes(tmp_path):
        assert_sorted(file, "station")
        footer = pq.read_metadata(file)
        assert all(
            footer.row_group(n).num_rows <= 75 for n in range(footer.num_row_groups)
        )


def test_compaction_with_missing_rows_is_not_committed(spark, tmp_path, monkeypatch):
    readings = make_df(spark, [reading("a", at("01 01:00"), 1)] * 2, "readings")
    original_open = compaction._open
    monkeypatch.setattr(
        compaction, "_open", lambda *args: original_open(*args).limit(1)
    )
    with pytest.raises(compaction.CompactionError):
        compaction.compact_monthly(readings, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        compaction.scan_compacted(spark, str(tmp_path))


def test_daily_files_have_deterministic_names_and_preserve_all_rows(
    spark, settings, awkward_tables, tmp_path
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "17"})
    readings = Inputs(spark, awkward_tables).readings()
    write_daily_files(readings, str(tmp_path))
    manifest = write_daily_files(readings, str(tmp_path), DOTTED_MEASURES)

    files = get_parquet_mtimes(tmp_path)
    assert {
        f"{tmp_path}/{key}" for (key,) in collect_rows(manifest, "object_key")
    } == set(files)
    sample_file = pq.ParquetFile(
        tmp_path / "station=007/date=2025-10-05/007_2025-10-05.parquet"
    )
    assert "pm2.5_atm_a" in sample_file.schema_arrow.names
    stored_rows = [
        row for file in files for row in collect_rows(pq.ParquetFile(file).read())
    ]
    assert_same_rows(stored_rows, collect_rows(readings))
    for file in files:
        assert_sorted(file)
