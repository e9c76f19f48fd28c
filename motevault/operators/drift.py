"""Schema drift handling for Parquet files that differ in columns, column order and types.

Spark's reader cannot merge these schemas: it neither merges integer or null types with doubles nor
reads nanosecond timestamps. Instead, Spark distributes a file listing (`motevault.sources.listing`)
and each task aligns its files to the archive schema with Arrow. The query plan is the same
regardless of the number of schemas.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import datetime

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motevault.operators.inventory import parse_object_keys
from motevault.schema import MEASURES, READING_COLUMNS, READINGS_SCHEMA, STATION_DAY
from motevault.sources.listing import FileOpener

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_READINGS_ARROW_SCHEMA = pa.schema(
    {
        "station": pa.string(),
        "date": pa.date32(),
        "sensor": pa.string(),
        "time_stamp": _TIMESTAMP_TYPE,
        **dict.fromkeys(MEASURES, pa.float64()),
    }
)
_FINDINGS_ARROW_SCHEMA = pa.schema(
    {
        "object_key": pa.string(),
        "problem": pa.string(),
        "stored_types": pa.map_(pa.string(), pa.string()),
    }
)
_DECODED_ARROW_SCHEMA = pa.unify_schemas(
    [_READINGS_ARROW_SCHEMA, _FINDINGS_ARROW_SCHEMA]
)
_DECODED_SCHEMA = f"{READINGS_SCHEMA}, object_key string, problem string, stored_types map<string, string>"
_CORRUPT_FILE_ERRORS = (ValueError, OSError, NotImplementedError)


def ensure_partition_columns(files: DataFrame) -> DataFrame:
    """Parse ``station`` and ``date`` from the object keys unless both columns already exist."""
    return files if set(STATION_DAY) <= set(files.columns) else parse_object_keys(files)


def decode_files(
    files: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
    station: str | None = None,
    source_names: Sequence[str] = MEASURES,
) -> DataFrame:
    """Decode each file once for use by both `extract_readings` and `extract_file_findings`.

    Each measure is looked up by its name in ``source_names``, falling back to its canonical name.
    If ``station`` is set, only the footers of other stations' files are read. Rows outside
    ``start <= time_stamp < end`` are filtered out within the task.
    """

    def read_readings(file: dict, parquet_file: pq.ParquetFile) -> pa.Table | None:
        if station is not None and file["station"] != station:
            return None
        table = _align_to_schema(
            parquet_file.read(use_threads=False), file, source_names
        )
        for compare, bound in ((pc.greater_equal, start), (pc.less, end)):
            if bound is not None:
                table = table.filter(
                    compare(table["time_stamp"], pa.scalar(bound, _TIMESTAMP_TYPE))
                )
        return table

    return _scan_files(files, read_readings)


def inspect_files(files: DataFrame) -> DataFrame:
    """Return only file findings. Files are read in full, as a valid footer can mask corruption."""

    def check_readable(_file: dict, parquet_file: pq.ParquetFile) -> None:
        parquet_file.read(use_threads=False)

    return extract_file_findings(_scan_files(files, check_readable))


def extract_readings(decoded: DataFrame) -> DataFrame:
    """Return the rows of all readable files, aligned to the archive schema by column name."""
    return decoded.where("object_key IS NULL").selectExpr(*READING_COLUMNS)


def extract_file_findings(decoded: DataFrame) -> DataFrame:
    """Return each file's ``station``, ``date`` and either its ``stored_types`` or ``problem``."""
    return decoded.where("object_key IS NOT NULL").select(
        *STATION_DAY, *_FINDINGS_ARROW_SCHEMA.names
    )


def unreadable_files(findings: DataFrame) -> DataFrame:
    """Return the ``object_key`` and ``problem`` of each file that could not be decoded."""
    return findings.where("problem IS NOT NULL").select("object_key", "problem")


def find_untyped_measures(
    findings: DataFrame, source_names: Sequence[str] = MEASURES
) -> list[str]:
    """Find the measures that are missing or null-typed in every readable file."""
    type_exprs = (
        f"coalesce(stored_types['{source}'], stored_types['{measure}'])"
        for source, measure in zip(source_names, MEASURES, strict=True)
    )
    type_flags = findings.selectExpr(
        *(f"bool_or({expr} != 'null')" for expr in type_exprs)
    ).first()
    return [
        measure
        for measure, has_type in zip(MEASURES, type_flags, strict=True)
        if not has_type
    ]


def find_unexpected_columns(
    findings: DataFrame, source_names: Sequence[str] = MEASURES
) -> DataFrame:
    """Find stored columns outside the readings schema and count the files containing each."""
    return (
        findings.selectExpr("explode(map_keys(stored_types)) AS column_name")
        .where(~F.col("column_name").isin(*READING_COLUMNS, *source_names))
        .groupBy("column_name")
        .agg(F.count("*").alias("file_count"))
    )


def audit_schema(findings: DataFrame) -> DataFrame:
    """Summarize files by column and stored type, reporting missing columns as ``absent``.

    Files are first grouped by distinct schema. Each schema is then compared with the set of all
    column names to find its missing columns. That set is bounded by the archive's schema and does
    not grow with the file count.
    """
    readable_files = findings.where("problem IS NULL")
    all_column_names = readable_files.selectExpr(
        "explode(map_keys(stored_types)) AS name"
    ).selectExpr("collect_set(name)")
    schemas = readable_files.groupBy(
        "station", F.expr("sort_array(map_entries(stored_types)) AS layout")
    ).agg(
        F.expr("count(*) AS file_count"),
        F.expr("min(date) AS first_date"),
        F.expr("max(date) AS last_date"),
    )
    type_stats = (
        schemas.withColumn("stored_types", F.map_from_entries("layout"))
        .withColumn("names", all_column_names.scalar())
        .withColumn("column_name", F.explode("names"))
        .withColumn(
            "stored_type", F.expr("coalesce(stored_types[column_name], 'absent')")
        )
        .groupBy("column_name", "stored_type")
        .agg(
            F.expr("sum(file_count) AS file_count"),
            F.expr("count(DISTINCT station) AS station_count"),
            F.expr("min(first_date) AS first_date"),
            F.expr("max(last_date) AS last_date"),
        )
    )
    return type_stats.selectExpr(
        "*",
        "count_if(stored_type != 'absent') OVER (PARTITION BY column_name) > 1 AS conflicting",
        "every(stored_type IN ('null', 'absent')) OVER (PARTITION BY column_name) AS always_null",
    )


def _scan_files(
    files: DataFrame, read_file: Callable[[dict, pq.ParquetFile], pa.Table | None]
) -> DataFrame:
    """Emit one findings row per file, plus any readings that ``read_file`` returns for it."""

    def scan_file(file: dict, opener: FileOpener) -> tuple[dict, pa.Table | None]:
        if file["date"] is None:
            return {"problem": "The key names no station-day"}, None
        try:
            with opener.open(file) as source:
                parquet_file = pq.ParquetFile(source)
                types = {
                    field.name: _type_name(field.type)
                    for field in parquet_file.schema_arrow
                }
                return {"stored_types": types}, read_file(file, parquet_file)
        except _CORRUPT_FILE_ERRORS as error:
            return {"problem": str(error)}, None

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opener = FileOpener()
        for file_batch in batches:
            findings = []
            for file in file_batch.to_pylist():
                finding, readings = scan_file(file, opener)
                findings.append(file | finding)
                for batch in readings.to_batches() if readings else ():
                    null_columns = (
                        pa.nulls(len(batch), dtype)
                        for dtype in _FINDINGS_ARROW_SCHEMA.types
                    )
                    yield pa.record_batch(
                        [*batch.columns, *null_columns], schema=_DECODED_ARROW_SCHEMA
                    )
            yield pa.RecordBatch.from_pylist(findings, _DECODED_ARROW_SCHEMA)

    source_column = "content" if "content" in files.columns else "store"
    scan_input = ensure_partition_columns(files).select(
        "object_key", *STATION_DAY, source_column
    )
    return scan_input.mapInArrow(scan_partition, _DECODED_SCHEMA)


def _type_name(kind: pa.DataType) -> str:
    if pa.types.is_dictionary(kind):
        return _type_name(kind.value_type)
    if pa.types.is_null(kind):
        return "null"
    if pa.types.is_integer(kind):
        return "integer"
    if pa.types.is_floating(kind):
        return "float"
    if kind in (pa.string(), pa.large_string(), pa.string_view()):
        return "string"
    if pa.types.is_timestamp(kind) and kind.unit in ("ns", "us"):
        return f"timestamp_{kind.unit}"
    return "other"


def _align_to_schema(
    table: pa.Table, file: dict, source_names: Sequence[str]
) -> pa.Table:
    by_name = dict(zip(table.column_names, table.columns, strict=True))
    null_column = pa.nulls(table.num_rows)
    name_pairs = zip(
        ("sensor", "time_stamp", *source_names), READING_COLUMNS[2:], strict=True
    )
    columns = [
        *(pa.repeat(file[name], table.num_rows) for name in STATION_DAY),
        *(
            by_name.get(source, by_name.get(target, null_column))
            for source, target in name_pairs
        ),
    ]
    return pa.Table.from_arrays(
        list(map(_cast_column, columns, _READINGS_ARROW_SCHEMA.types)),
        schema=_READINGS_ARROW_SCHEMA,
    )


def _cast_column(
    column: pa.ChunkedArray, kind: pa.DataType
) -> pa.Array | pa.ChunkedArray:
    """Cast a stored column to the archive's type, returning nulls where conversion fails."""
    if kind == pa.float64() and _type_name(column.type) == "string":
        numeric_values = pd.to_numeric(
            column.cast(pa.string()).to_pandas(), errors="coerce"
        )
        return pa.array(numeric_values, kind, from_pandas=True)
    try:
        return column.cast(kind, safe=False)
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError):
        return pa.nulls(len(column), kind)
