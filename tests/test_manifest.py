import json
from datetime import datetime, timedelta, timezone

import pytest

from motevault.operators.manifest import (
    build_manifest,
    select_default_station,
    compute_network_bounds,
)
from motevault.plans import explorer, stations
from motevault.plans.inputs import Inputs
from motevault.sources.exports import read_metadata_or_empty, read_station_export
from motevault.sources.manifest import ManifestError, read_manifest, write_manifest
from tests.support import assert_same_rows, day, collect_rows


@pytest.fixture(scope="module")
def manifest(spark, awkward_tables):
    inputs = Inputs(spark, awkward_tables)
    manifest_df = build_manifest(
        inputs.deployments(), inputs.inventory(), inputs.table("station_meta")
    )
    return spark.createDataFrame(manifest_df.toArrow())


def test_manifest_is_single_json_object_sorted_by_station_id(
    spark, settings, manifest, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    path = tmp_path / "site" / "manifest.json"
    generated_at = datetime(2025, 10, 15, 8, 30, 5, 999, timezone(timedelta(hours=2)))
    write_manifest(manifest.limit(1), str(path), "earlier")
    write_manifest(manifest, str(path), "https://archive.example", generated_at)

    document = json.loads(path.read_text())
    assert list(document) == ["generated_at", "bucket_base", "stations"]
    assert document["generated_at"] == "2025-10-15T06:30:05Z"
    stations_by_id = {station["id"]: station for station in document["stations"]}
    assert list(stations_by_id) == sorted(
        station for (station,) in collect_rows(manifest, "id")
    )
    assert stations_by_id["orphan"] == {
        "id": "orphan",
        "name": "orphan",
        "lat": None,
        "lon": None,
        "elevation": None,
        "deployment_date": None,
        "dates": ["2025-10-02"],
    }
    assert read_manifest(spark, str(path)).bucket_base == "https://archive.example"

    indented_path = tmp_path / "indented.json"
    indented_path.write_text(json.dumps(document, indent=2))
    assert_same_rows(
        collect_rows(read_manifest(spark, str(indented_path)).stations),
        collect_rows(manifest),
    )


def test_empty_manifest_has_no_rows(spark, manifest, tmp_path):
    path = tmp_path / "manifest.json"
    write_manifest(manifest.limit(0), str(path), "base")
    assert json.loads(path.read_text())["stations"] == []
    empty_df = read_manifest(spark, str(path)).stations
    assert (
        empty_df.isEmpty()
        and compute_network_bounds(empty_df).isEmpty()
        and select_default_station(empty_df).isEmpty()
    )


def test_missing_or_truncated_manifest_raises(spark, manifest, tmp_path):
    complete_path = tmp_path / "whole.json"
    truncated_path = tmp_path / "cut.json"
    with pytest.raises(ManifestError):
        read_manifest(spark, str(complete_path))
    write_manifest(manifest, str(complete_path), "base")
    for line_count in (0, 3):
        truncated_path.write_text(
            "".join(complete_path.read_text().splitlines(keepends=True)[:line_count])
        )
        with pytest.raises(ManifestError):
            read_manifest(spark, str(truncated_path))


def test_manifest_lines_are_never_partially_parsed(spark, manifest, tmp_path):
    write_manifest(manifest, f"{tmp_path}/whole.json", "base")
    text = (tmp_path / "whole.json").read_text()

    def read_with_separator(name: str, separator: str):
        (tmp_path / name).write_text(text.replace("}\n,{", separator, 1))
        return read_manifest(spark, str(tmp_path / name)).stations

    assert_same_rows(
        collect_rows(read_with_separator("two on a line", "},{")),
        collect_rows(manifest),
    )
    # The malformed separators are synthetic test data.
    for name, separator in {"junk": "} junk\n,{", "no comma": "}\n{"}.items():
        with pytest.raises(ManifestError):
            read_with_separator(name, separator)


def test_default_station_falls_back_to_first_id_without_data(manifest):
    default_station_df = select_default_station(manifest.filter("size(dates) = 0"))
    assert collect_rows(default_station_df) == [("late", False, None, None)]


# The malformed station exports are synthetic test data.
@pytest.mark.parametrize("content", [None, '[{"station": "a"', "<html>"])
def test_unreadable_metadata_warns_and_returns_empty(spark, tmp_path, caplog, content):
    path = tmp_path / "stations.json"
    if content:
        path.write_text(content)
    assert read_metadata_or_empty(
        spark, lambda: read_station_export(spark, str(path))
    ).isEmpty()
    assert "metadata is unreadable" in caplog.text


def test_manifest_and_file_listing_return_same_readings(
    spark, awkward_tables, tmp_path
):
    stations.publish_manifest(spark, awkward_tables, str(tmp_path))
    args = (spark, awkward_tables, "ab", day(5), day(6))
    result_df = explorer.explore_recent_readings(
        *args, manifest=f"{tmp_path}/manifest.json"
    )
    assert set(collect_rows(result_df, "station", "date")) == {
        ("ab", day(5)),
        ("ab", day(6)),
    }
    assert_same_rows(
        collect_rows(result_df), collect_rows(explorer.explore_recent_readings(*args))
    )
