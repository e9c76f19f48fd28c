import json

import pyarrow.parquet as pq
import pytest

from motevault.cli import main
from motevault.schema import DOTTED_MEASURES
from motevault.sources.daily_files import write_daily_files
from tests.awkward import legacy_files
from tests.support import (
    make_arrow_table,
    at,
    body,
    get_parquet_mtimes,
    day,
    make_df,
    page,
    reading,
    record,
    make_response,
    to_epoch_seconds,
)

pytestmark = pytest.mark.usefixtures("spark")


def run(command: str, *flags: str, **options) -> int:
    option_args = (
        f"--{name.replace('_', '-')}={value}" for name, value in options.items()
    )
    return main([command, *flags, *option_args])


def test_explore_reads_nightly_output_via_manifest(tmp_path, capsys):
    (tmp_path / "registry.json").write_text(
        page(0, record("007", "s1", day(1)))["body"]
    )
    (tmp_path / "stations.json").write_text(
        json.dumps([{"station": "007", "name": "Hill"}])
    )
    response = make_response(
        1, "007", day(1), body([[to_epoch_seconds("01 08:00"), 4.5]])
    )
    pq.write_table(
        make_arrow_table([response], "history_responses"), tmp_path / "recorded.parquet"
    )
    output_paths = {
        "archive": tmp_path / "archive",
        "manifest": tmp_path / "manifest.json",
    }

    assert not run(
        "nightly",
        registry=tmp_path / "registry.json",
        stations=tmp_path / "stations.json",
        recorded=tmp_path / "recorded.parquet",
        work=tmp_path / "work",
        run_date=day(3),
        daily_files=tmp_path / "public",
        **output_paths,
    )
    assert (
        json.loads(output_paths["manifest"].read_text())["stations"][0]["name"]
        == "Hill"
    )
    daily_file = tmp_path / "public/station=007/date=2025-10-01/007_2025-10-01.parquet"
    assert list(get_parquet_mtimes(tmp_path / "public")) == [str(daily_file)]
    assert not run("explore", station="007", **output_paths)
    assert "2025-10-01 08:00:00" in capsys.readouterr().out


def test_read_explore_and_migrate_handle_schema_drift(tmp_path, capsys):
    legacy_dir = tmp_path / "old"
    for file in legacy_files():
        (legacy_dir / file["object_key"]).parent.mkdir(parents=True)
        (legacy_dir / file["object_key"]).write_bytes(file["content"])

    assert not run(
        "read", archive=legacy_dir, start=day(7), end=day(8), save=tmp_path / "range"
    )
    assert pq.read_table(tmp_path / "range").num_rows == 4
    assert not run(
        "explore", "--drifted", archive=legacy_dir / "air-quality", station="old"
    )
    assert "2025-10-07 23:59:59" in capsys.readouterr().out
    assert not run(
        "migrate",
        archive=legacy_dir,
        target=tmp_path / "new",
        quarantine=tmp_path / "bad",
    )
    assert len(get_parquet_mtimes(tmp_path / "new")) == 3


def test_explore_reads_dotted_daily_files_with_and_without_listing(
    spark, tmp_path, monkeypatch
):
    public_dir = tmp_path / "public"
    manifest_path = tmp_path / "manifest.json"
    readings_df = make_df(spark, [reading("a", at("01 08:00"), 4.5)], "readings")
    write_daily_files(readings_df, str(public_dir), DOTTED_MEASURES)
    assert not run(
        "explore", "--dotted-names", archive=public_dir, save=tmp_path / "listed"
    )

    monkeypatch.delattr("motevault.sources.archive.list_files")
    dates = ["2025-10-01", "2025-10-02"]
    manifest_path.write_text(json.dumps({"stations": [{"id": "a", "dates": dates}]}))
    paths = {"archive": public_dir, "manifest": manifest_path}
    assert not run("explore", "--dotted-names", **paths, save=tmp_path / "named")
    for output_name in ("listed", "named"):
        assert pq.read_table(tmp_path / output_name)["pm2_5_atm_a"].to_pylist() == [4.5]
    assert run("explore", "--dotted-names", "--strict", **paths) == 1


def test_plan_accepts_typed_parameters(awkward_tables, tmp_path):
    param_flags = (
        "--set=station=zero",
        "--set=start=2025-10-05",
        "--set=end=2025-10-05T03:00",
    )
    paths = {"tables": awkward_tables, "save": tmp_path / "r"}
    assert not run("plan", "station_time_range", *param_flags, **paths)
    assert pq.read_table(tmp_path / "r").num_rows == 3


@pytest.mark.parametrize("setting", ["colour=red", "start=soon"])
def test_plan_rejects_invalid_parameter(awkward_tables, setting):
    assert run("plan", "station_time_range", tables=awkward_tables, set=setting) == 1


def test_backfill_fails_fast_on_missing_credential(tmp_path, caplog):
    paths = dict.fromkeys(("registry", "archive", "work"), tmp_path / "unused")
    api_options = {
        "history_url": "https://history.example/{sensor}",
        "header": "Key=UNSET_IN_TESTS",
    }
    assert run("backfill", **paths, **api_options) == 1
    assert "UNSET_IN_TESTS" in caplog.text


def test_plans_are_listed_with_descriptions(capsys):
    assert not run("plans")
    assert "nowcast_pm25: Compute the weighted" in capsys.readouterr().out
