"""Read and write the manifest, the single JSON document that the explorer loads.

The document has one station per line, so it is valid JSON for a browser and can also be read
and written in parallel by Spark tasks.
"""

import json
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motevault.functions.parsing import parse_json_object
from motevault.scratch import materialize_with_metrics, get_scratch_path
from motevault.sources.storage import Location

STATION_COLUMNS = ["id", "name", "lat", "lon", "elevation", "deployment_date", "dates"]

_STATION_SCHEMA = (
    "id string, name string, lat double, lon double, elevation double, deployment_date date, "
    "dates array<date>"
)
_MANIFEST_SCHEMA = f"generated_at string, bucket_base string, stations array<struct<{_STATION_SCHEMA}>>"
_LIST_START = b', "stations": [\n'
_LIST_END = b"]}\n"
_MAX_HEADER_BYTES = 1 << 16


class ManifestError(Exception):
    """Raised when a manifest is missing, incomplete or malformed."""


@dataclass(frozen=True)
class Manifest:
    generated_at: str | None
    bucket_base: str | None
    stations: DataFrame


def write_manifest(
    stations_df: DataFrame,
    path: str,
    bucket_base: str,
    generated_at: datetime | None = None,
) -> None:
    """Write ``stations_df`` sorted by id and with explicit nulls, replacing any existing manifest.

    Tasks sort and serialize the stations; their part files are then concatenated as raw bytes.
    """
    spark = stations_df.sparkSession
    parts_dir = get_scratch_path(spark, "manifest-parts")
    station_json = F.to_json(F.struct(*STATION_COLUMNS), {"ignoreNullFields": "false"})
    stations_df.orderBy("id").select(F.concat(F.lit(","), station_json)).write.text(
        parts_dir, "none"
    )

    parts = [
        Location(spark, part) for part in Location(spark, parts_dir).glob("part-*")
    ]
    non_empty_parts = [part for part in parts if part.size()]
    generated_at_utc = (generated_at or datetime.now(UTC)).astimezone(UTC)
    header = {
        "generated_at": f"{generated_at_utc:%Y-%m-%dT%H:%M:%SZ}",
        "bucket_base": bucket_base,
    }
    Location(spark, path).assemble(
        json.dumps(header).removesuffix("}").encode() + _LIST_START,
        # Every line has a leading comma; skip it on the first line to keep the JSON valid.
        [(part, 0 if index else 1) for index, part in enumerate(non_empty_parts)],
        _LIST_END,
    )


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """Read a manifest, with one row per station. Raises `ManifestError` if it is unreadable."""
    file = Location(spark, path)
    if not file.exists():
        raise ManifestError(f"There is no manifest at {path}")
    header = _read_manifest_header(file)
    stations_df = None if header is None else _read_station_lines(spark, path)
    if stations_df is None:
        return _read_multiline_manifest(spark, path)
    return Manifest(header.get("generated_at"), header.get("bucket_base"), stations_df)


def _read_station_lines(spark: SparkSession, path: str) -> DataFrame | None:
    """Parse one station per line between header and footer; return None for any other layout."""
    line = F.col("value")
    is_header_or_footer = line.endswith(_LIST_START.decode().rstrip()) | (
        line == _LIST_END.decode().rstrip()
    )
    lines_df, metrics = materialize_with_metrics(
        spark.read.text(path).select(
            is_header_or_footer.alias("is_frame"),
            line.startswith(",").alias("has_comma"),
            parse_json_object(F.regexp_replace(line, "^,", ""), _STATION_SCHEMA).alias(
                "station"
            ),
        ),
        frames=F.expr("count_if(is_frame)"),
        commas=F.expr("count_if(has_comma)"),
        stations=F.expr("count(station)"),
        lines=F.expr("count(*)"),
    )
    has_valid_layout = metrics["frames"] == metrics["lines"] - metrics["stations"] == 2
    if not has_valid_layout or metrics["commas"] != max(metrics["stations"] - 1, 0):
        return None
    return lines_df.filter("NOT is_frame").select("station.*")


def _read_manifest_header(file: Location) -> dict | None:
    """Return the fields before ``stations``, or None unless this is complete `write_manifest` output."""
    header, separator, _ = file.read_bytes(0, _MAX_HEADER_BYTES).partition(_LIST_START)
    footer = b"\n" + _LIST_END
    if not separator or b"\n" in header:
        return None
    if file.read_bytes(file.size() - len(footer), len(footer)) != footer:
        return None
    try:
        return json.loads(header + b"}")
    except ValueError:
        return None


def _read_multiline_manifest(spark: SparkSession, path: str) -> Manifest:
    """Read a manifest written by another tool. Free-form JSON is not splittable across tasks."""
    manifest_df = spark.read.text(path, wholetext=True).select(
        F.inline(F.array(parse_json_object("value", _MANIFEST_SCHEMA)))
    )
    header = (
        manifest_df.filter("stations IS NOT NULL")
        .select("generated_at", "bucket_base")
        .first()
    )
    if header is None:
        raise ManifestError(f"{path} is not a manifest")
    return Manifest(*header, manifest_df.select(F.inline("stations")))
