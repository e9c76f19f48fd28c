"""Daily files with deterministic names, for clients that can fetch files but not list directories.

A browser builds each file's URL from the manifest, as `select_files` does. Spark's writer
generates its own file names, so here Spark shuffles and sorts the rows and each task streams them
into named files with Arrow. A file appears at its final path only when it is complete, and task
retries are idempotent.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motevault.schema import (
    INVENTORY,
    MEASURES,
    READING_COLUMNS,
    READING_KEYS,
    STATION_DAY,
)
from motevault.scratch import materialize
from motevault.session import get_task_count
from motevault.sources.archive import cluster_by_day
from motevault.sources.listing import address_files
from motevault.sources.storage import Location

_WRITE_RESULT_SCHEMA = "station string, date date, object_key string, row_count bigint"

# Percent-encode only characters that affect path parsing; partition discovery decodes them.
_PATH_ESCAPES = {"%": "%25", "/": "%2F"}
_OBJECT_KEY_TEMPLATE = "station={0}/date={1}/{0}_{1}.parquet"
# The same template for Spark's format_string, with the station and date as arguments.
DAILY_KEY_FORMAT = _OBJECT_KEY_TEMPLATE.format("%1$s", "%2$s")


def daily_files(station_days: DataFrame, root: str) -> DataFrame:
    """Derive each station-day's file path under ``root`` without listing storage."""
    escaped_station = F.col("station")
    for character, escape in _PATH_ESCAPES.items():
        escaped_station = F.replace(escaped_station, F.lit(character), F.lit(escape))
    object_key = F.format_string(
        DAILY_KEY_FORMAT, escaped_station, F.col("date").cast("string")
    )
    repartitioned = station_days.repartition(
        get_task_count(station_days.sparkSession), *STATION_DAY
    )
    return address_files(repartitioned.withColumn("object_key", object_key), root)


def write_daily_files(
    readings: DataFrame, root: str, measure_names: Sequence[str] = MEASURES
) -> DataFrame:
    """Write ``station=<id>/date=<day>/<id>_<day>.parquet`` under ``root``, sorted by timestamp.

    ``root`` must be mounted on all executors or be on a filesystem that Arrow supports. Each file
    has all columns, with the measures renamed to ``measure_names``. Returns one row per file.
    """
    root_uri = Location(readings.sparkSession, root).arrow_uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root_path = FileSystem.from_uri(root_uri)
        renamed = (
            batch.rename_columns([*READING_KEYS, *measure_names]) for batch in batches
        )
        for (station, day), day_batches in groupby(
            _split_by_station_day(renamed), _get_station_day
        ):
            object_key = _OBJECT_KEY_TEMPLATE.format(
                station.translate(str.maketrans(_PATH_ESCAPES)), day
            )
            row_count = _write_file(
                filesystem, f"{root_path}/{object_key}", day_batches
            )
            write_result = {
                "station": station,
                "date": day,
                "object_key": object_key,
                "row_count": row_count,
            }
            yield pa.RecordBatch.from_pylist([write_result])

    clustered = cluster_by_day(readings.selectExpr(*READING_COLUMNS))
    return materialize(clustered.mapInArrow(write_partition, _WRITE_RESULT_SCHEMA))


def copy_daily_files(files: DataFrame, root: str) -> DataFrame:
    """Write each station-day's ``content`` unchanged to its file and return the station-days."""

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            filesystem, _ = FileSystem.from_uri(batch["store"][0].as_py())
            for path, content in zip(batch["object_key"].to_pylist(), batch["content"]):
                with new_file(filesystem, path) as output:
                    output.write(content.as_buffer())
            yield batch.select(STATION_DAY)

    target_files = daily_files(files.select(*STATION_DAY, "content"), root)
    return materialize(target_files.mapInArrow(copy_partition, INVENTORY))


def _split_by_station_day(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        stations, days = (
            batch[name].to_numpy(zero_copy_only=False) for name in STATION_DAY
        )
        boundaries = (
            np.flatnonzero((stations[1:] != stations[:-1]) | (days[1:] != days[:-1]))
            + 1
        )
        for start, end in pairwise([0, *boundaries.tolist(), batch.num_rows]):
            yield batch[start:end]


def _get_station_day(piece: pa.RecordBatch) -> tuple[str, date]:
    return piece["station"][0].as_py(), piece["date"][0].as_py()


def _write_file(
    system: FileSystem, path: str, batches: Iterator[pa.RecordBatch]
) -> int:
    first_batch = next(batches)
    row_count = first_batch.num_rows
    with new_file(system, path) as output, pq.ParquetWriter(
        output, first_batch.schema
    ) as writer:
        writer.write_batch(first_batch)
        for batch in batches:
            writer.write_batch(batch)
            row_count += batch.num_rows
    return row_count


@contextmanager
def new_file(system: FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file, and move the file to ``path`` on success."""
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    system.create_dir(parent_dir)
    with system.open_output_stream(temp_path) as output:
        yield output
    system.move(temp_path, path)
