"""Compact the archive into a scan-optimised copy with a few large files per month."""

import math
from contextlib import closing
from datetime import date

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from motevault.schema import READING_COLUMNS, READINGS_SCHEMA
from motevault.scratch import scratch_scope
from motevault.session import get_task_count
from motevault.sources.daily_files import new_file
from motevault.sources.listing import FileOpener, list_files
from motevault.sources.small_files import parquet_writer, read_batches
from motevault.sources.storage import Location, TemporaryFolder
from motevault.sources.versioned import VersionedFolder

TARGET_FILE_BYTES = 256 << 20

# Estimated row size in a large Parquet file, used to derive the file count from the target size.
STORED_BYTES_PER_ROW = 40

# Minimum write parallelism, even for a small archive.
_MIN_WRITERS = 8

# A row takes ten times more space in a sort than on disk, so large files are sorted in runs.
_ROWS_PER_RUN = 250_000


class CompactionError(Exception):
    """Raised when the compacted row counts do not match the source."""


def compact_monthly(
    readings: DataFrame, root: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Write ``readings`` partitioned by the month of ``date`` and sorted by station and time.

    Each call writes a new version under ``root``, which becomes visible to readers only after its
    row counts are validated against the source. High-volume stations are split across as many
    files as needed.

    Large files are assembled from sorted runs, so task memory is independent of archive size and
    target file size. If Arrow cannot access the store, one task sorts each file and may spill.
    """
    rows = readings.selectExpr(*READING_COLUMNS, "trunc(date, 'month') AS month_start")
    expected_counts = _count_rows_per_month(rows)
    total_rows = sum(expected_counts.values())
    num_files = max(
        math.ceil(total_rows * STORED_BYTES_PER_ROW / target_file_bytes), _MIN_WRITERS
    )
    runs_per_file = math.ceil(total_rows / (num_files * _ROWS_PER_RUN))

    spark = readings.sparkSession
    root_location = Location(spark, root)
    root_location.make_folder()
    with VersionedFolder(spark, root).new_version() as version:
        if runs_per_file > 1 and root_location.is_open_to_arrow():
            with scratch_scope(spark), closing(
                TemporaryFolder(spark, root)
            ) as temp_dir:
                _write_sorted(
                    rows, f"{temp_dir.path}/sorted", num_files * runs_per_file
                )
                _merge_sorted_runs(
                    list_files(spark, f"{temp_dir.path}/sorted"),
                    version.path,
                    runs_per_file,
                )
        else:
            _write_sorted(rows, version.path, num_files)
        actual_counts = _count_rows_per_month(_open(spark, version.path))
        if actual_counts != expected_counts:
            raise CompactionError(
                f"Expected the row counts {expected_counts}, but wrote {actual_counts}"
            )


def scan_compacted(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest validated version, including the ``month_start`` and ``file`` columns."""
    version = VersionedFolder(spark, root).latest()
    if not version:
        raise FileNotFoundError(f"There is no compacted archive at {root}")
    return _open(spark, version.path)


def _write_sorted(rows: DataFrame, path: str, num_partitions: int) -> None:
    """Write one sorted file per range partition and month, numbered in partition order."""
    sort_keys = ["month_start", "station", F.asc_nulls_last("time_stamp")]
    (
        # Break ties on the input partition id to avoid skew when many rows share a timestamp.
        rows.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(num_partitions, *sort_keys, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*sort_keys)
        .write.partitionBy("month_start")
        .parquet(path)
    )


def _merge_sorted_runs(runs: DataFrame, path: str, runs_per_file: int) -> None:
    """Concatenate each month's consecutive runs into larger files, with one row group per run."""
    output_uri = Location(runs.sparkSession, path).arrow_uri()
    schema = to_arrow_schema(StructType.fromDDL(READINGS_SCHEMA))

    def concat_runs(run_files: pa.Table) -> pa.Table:
        (fs, base_path), opener = FileSystem.from_uri(output_uri), FileOpener()
        target_path = f"{base_path}/{run_files['target'][0].as_py()}"
        with new_file(fs, target_path) as output, parquet_writer(
            output, schema
        ) as writer:
            for run in run_files.sort_by("run").to_pylist():
                writer.write_table(
                    pa.Table.from_batches(read_batches(opener, run, schema), schema)
                )
        return run_files.select(["target"])[:1]

    numbered_runs = runs.selectExpr(
        "store",
        "object_key",
        "int(regexp_extract(object_key, '/part-([0-9]+)[^/]*$')) AS run",
        f"format_string('%s/part-%05d.parquet', folder, run div {runs_per_file}) AS target",
    )
    runs_by_target = numbered_runs.repartition(
        get_task_count(runs.sparkSession), "target"
    ).groupBy("target")
    runs_by_target.applyInArrow(concat_runs, "target string").write.format("noop").mode(
        "append"
    ).save()


def _open(spark: SparkSession, path: str) -> DataFrame:
    readings = spark.read.schema(f"{READINGS_SCHEMA}, month_start date").parquet(path)
    return readings.selectExpr("*", "_metadata.file_path AS file")


def _count_rows_per_month(rows: DataFrame) -> dict[date, int]:
    """Return the row count for each calendar month."""
    return dict(rows.groupBy("month_start").count().collect())
