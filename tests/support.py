"""Test data builders, and assertions that ignore row order and floating-point error."""

import json
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from motevault.schema import INPUT_TABLES


def get_sample_tables_dir(scale_factor: str) -> str:
    """Return the sample tables directory for a scale factor such as ``sf0.01``."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def at(text: str) -> datetime:
    """Parse a day and time such as ``"07 14:05"`` as a UTC timestamp in October 2025."""
    return datetime.fromisoformat(f"2025-10-{text}").replace(tzinfo=UTC)


def day(day_of_month: int) -> date:
    """Return the date for the given day of October 2025."""
    return date(2025, 10, day_of_month)


def hour(offset: int) -> datetime:
    """Return the timestamp ``offset`` hours after 2025-10-01 00:00 UTC."""
    return at("01 00:00") + timedelta(hours=offset)


def to_epoch_seconds(text: str) -> int:
    return int(at(text).timestamp())


def make_arrow_table(rows: Iterable[Mapping], schema: str) -> pa.Table:
    """Build an Arrow table from row mappings, filling missing fields with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLES.get(schema, schema)))
    return pa.Table.from_pylist(list(rows), arrow_schema)


def make_df(spark: SparkSession, rows: Iterable[Mapping], schema: str) -> DataFrame:
    """Build a DataFrame, where ``schema`` is an input table name or a DDL string."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_tables(tables_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write every input table as Parquet, leaving those missing from ``tables`` empty."""
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(tables.get(name, []), name), tables_dir / f"{name}.parquet"
        )
    return str(tables_dir)


def reading(
    station: str, timestamp: datetime | None, pm25: float | None = None, **overrides
) -> dict:
    """Build a reading for sensor ``s1``, dated by its timestamp, with ``pm25`` on both channels."""
    return {
        "station": station,
        "date": timestamp.date() if timestamp else day(7),
        "sensor": "s1",
        "time_stamp": timestamp,
        "pm2_5_atm_a": pm25,
        "pm2_5_atm_b": pm25,
    } | overrides


def make_hourly_series(
    station: str, values: Iterable, first: int = 0, **overrides
) -> list[dict]:
    """Build hourly readings starting at ``hour(first)``, leaving a gap for each None value."""
    hourly_values = enumerate(values, first)
    return [
        reading(station, hour(n), value, **overrides)
        for n, value in hourly_values
        if value is not None
    ]


def make_complete_days(station: str, values: Iterable[float]) -> list[dict]:
    """Build one day of readings per value from October 1, each with the minimum 18 hours of coverage."""
    daily_rows = (
        make_hourly_series(station, [value] * 18, 24 * n)
        for n, value in enumerate(values)
    )
    return [row for rows in daily_rows for row in rows]


def body(
    samples: Sequence[Sequence], fields: Sequence = ("time_stamp", "pm2_5_atm_a")
) -> str:
    return json.dumps({"fields": fields, "data": samples})


def make_response(
    response_id: int, station: str, requested_date: date, text: str | None, **overrides
) -> dict:
    """Build a successful response for sensor ``s1``, received well after the requested date."""
    return {
        "response_id": response_id,
        "station": station,
        "date": requested_date,
        "sensor": "s1",
        "received_at": at("15 03:00"),
        "status": 200,
        "body": text,
    } | overrides


def record(
    station: str | None, sensor: str | int | None, deployment_date: date | str | None
) -> dict:
    fields = {
        "Deployment ID": f"D-{station}-{sensor}",
        "Registration ID": sensor,
        "Station ID": None if station is None else [station],
        "Deployment Date": deployment_date and str(deployment_date),
    }
    return {
        "fields": {name: value for name, value in fields.items() if value is not None}
    }


def page(page_no: int, *records: Mapping) -> dict:
    return {"page_no": page_no, "body": json.dumps({"records": records})}


def object_key(
    station: str, partition_date: date | str, filename: str = "readings.parquet"
) -> str:
    return f"air-quality/station={station}/date={partition_date}/{filename}"


def get_parquet_mtimes(root: Path | str) -> dict[str, int]:
    """Map each Parquet file under ``root`` to its modification time in nanoseconds."""
    return {
        str(file): file.stat().st_mtime_ns for file in Path(root).rglob("*.parquet")
    }


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    """Run a DuckDB query with the input tables registered as views."""
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as connection:
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{tables_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving order and casting timestamps to timezone-aware UTC."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    arrays = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in result.columns
    ]
    return list(zip(*(column.to_pylist() for column in arrays), strict=True))


def measure_shuffle_writes(df: DataFrame, metric: str = "Records") -> list[int]:
    """Execute ``df`` and return the number of ``Records`` or ``Bytes`` written by each shuffle."""

    def collect_metrics(node) -> list[int]:
        if node.nodeName() == "AdaptiveSparkPlan":
            return collect_metrics(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return collect_metrics(node.plan())
        children = [node.children().apply(n) for n in range(node.children().size())]
        values = [value for child in children for value in collect_metrics(child)]
        if node.nodeName() == "Exchange":
            values.append(node.metrics().apply(f"shuffle{metric}Written").value())
        return values

    df.toArrow()
    return collect_metrics(df._jdf.queryExecution().executedPlan())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, within a float tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected, strict=False):
        assert row == expected_row or _rows_approx_equal(
            row, expected_row
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, tables_dir: str) -> None:
    """Assert that ``df`` matches the schema and rows of the DuckDB result, which must be non-empty."""
    actual = df.toArrow()
    expected = run_sql(sql, tables_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert expected.num_rows, "Two empty results prove nothing"
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(dtype: pa.DataType) -> str:
        if pa.types.is_list(dtype):
            return f"list of {normalize_type(dtype.value_type)}"
        return "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point error does not determine row order."""
    exact_values = [str(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        round(value, 7) if isinstance(value, float) else -math.inf for value in row
    ]


def _rows_approx_equal(actual: tuple, expected: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(actual, expected, strict=True)
    )
