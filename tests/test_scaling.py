"""Check the physical plan properties needed to scale to a large archive."""

import re

import pytest

from motevault.operators import selections
from motevault.operators.air_quality import compute_rolling_24h_stats
from motevault.operators.explorer import filter_time_range
from motevault.operators.layout import join_on_station_day
from motevault.plans import air_quality, explorer, ingest, quality
from motevault.plans.inputs import Inputs
from motevault.scratch import materialize
from motevault.session import WINDOW_GROUP_LIMIT_KEY
from tests.support import at, day, make_df, reading, collect_rows


@pytest.fixture
def plan_of(settings, capsys):
    settings({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_join_splits_skewed_station_day_across_tasks(spark, settings, plan_of):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    readings_df = spark.range(0, 50_000, 1, 8).selectExpr(
        "if(id % 3 = 0, string(id % 99), 'busy') AS station",
        "date_from_unix_date(id div 50000) AS date",
        "id",
    )
    joined_df = join_on_station_day(
        readings_df, materialize(readings_df.select("station", "date").distinct())
    )
    assert joined_df.toArrow().num_rows == 50_000
    assert "skew=true" in plan_of(joined_df)


def test_hourly_means_prune_columns_and_shuffle_only_partial_aggregates(
    spark, awkward_tables, plan_of
):
    plan = plan_of(Inputs(spark, awkward_tables).hourly_pm25())
    read_schema = (
        "station:string,time_stamp:timestamp,pm2_5_atm_a:double,pm2_5_atm_b:double"
    )
    assert f"ReadSchema: struct<{read_schema}>" in plan
    assert "partial_avg" in plan and plan.count("Exchange") == 1


def test_valid_body_is_parsed_once_without_python_udfs(spark, awkward_tables, plan_of):
    plan = plan_of(ingest.decode_history(spark, awkward_tables))
    assert plan.count("StructField(data,") == 1
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize(
    "plan",
    [air_quality.rolling_24h_pm25, quality.pm25_spikes, quality.stuck_sensor_runs],
)
def test_first_window_over_raw_samples_is_partitioned_by_day(
    spark, awkward_tables, plan_of, plan
):
    physical_plan = plan_of(plan(spark, awkward_tables))
    window_specs = re.findall(
        r"windowspecdefinition\((.*?) (?:ASC|DESC)", physical_plan
    )
    assert " day#" in window_specs[-1]


def test_rolling_windows_shuffle_unskewed_stations_once(spark, plan_of):
    readings_df = make_df(
        spark, [reading(str(n), at("01 00:00"), n) for n in range(500)], "readings"
    )
    assert plan_of(compute_rolling_24h_stats(readings_df)).count("Exchange") == 1


def test_rolling_windows_aggregate_skewed_station_by_timestamp_before_shuffle(
    spark, plan_of
):
    readings_df = make_df(
        spark, [reading("a", at("01 00:00"), n) for n in range(500)], "readings"
    )
    plan = plan_of(compute_rolling_24h_stats(readings_df))
    assert re.search(
        r"Exchange hashpartitioning\(station#\d+, time_stamp.*\n.*partial_sum", plan
    )


def test_pagination_applies_both_window_group_limits_before_shuffle(
    spark, awkward_tables, plan_of
):
    plan = plan_of(explorer.page_selections(spark, awkward_tables))
    assert len(re.findall(r"WindowGroupLimit .* Partial", plan)) == 2


def test_deep_pagination_preserves_limit_pushdown_for_other_requests(
    spark, settings, plan_of
):
    settings({WINDOW_GROUP_LIMIT_KEY: "100"})
    readings_df = make_df(
        spark, [reading("a", at("01 00:00"), n) for n in range(200)], "readings"
    )
    requests = [{"request_id": n, "station": "a", "page_index": n} for n in (0, 3)]
    selections_df = selections.resolve_requests(
        make_df(spark, requests, "explorer_requests"), readings_df
    )
    pages_df = selections.paginate_rows(selections_df, readings_df)
    assert len(re.findall(r"WindowGroupLimit .*, 50, Partial", plan_of(pages_df))) == 2
    assert sorted(collect_rows(pages_df, "row_no")) == [
        (n,) for n in [*range(1, 51), *range(151, 201)]
    ]


def test_preview_shuffles_only_candidates_and_counts(spark, awkward_tables, plan_of):
    plan = plan_of(quality.station_preview_sample(spark, awkward_tables))
    shuffle_inputs = re.findall(r"Exchange hashpartitioning.*\n(.*)", plan)
    assert len(shuffle_inputs) == 2
    assert all(
        re.search(r"100, Partial|keys=\[station#\d+\], f", node)
        for node in shuffle_inputs
    )
