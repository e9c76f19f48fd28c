"""Check approximate aggregates and sampling against exact results."""

from collections import Counter
from datetime import timedelta

import pandas as pd
import pytest

from motevault.operators import profiling
from motevault.plans import quality
from motevault.schema import MEASURES, READING_KEYS
from tests.support import at, day, make_df, reading, collect_rows, get_sample_tables_dir


@pytest.fixture(params=["awkward", "sf0.1"])
def tables(request, awkward_tables) -> str:
    return (
        awkward_tables
        if request.param == "awkward"
        else get_sample_tables_dir(request.param)
    )


def test_quantile_rank_error_is_within_half_a_percent(spark, tables):
    by_date = dict(list(pd.read_parquet(f"{tables}/readings.parquet").groupby("date")))
    actual = quality.approx_measure_quantiles(spark, tables).collect()
    assert len(actual) == sum(
        pdf[list(MEASURES)].notna().any().sum() for pdf in by_date.values()
    )
    for row in actual:
        values = by_date[row.date][row.variable_name].dropna().to_numpy()
        assert row[2:5] == (len(values), values.min(), values.max())
        for name, rank in profiling.QUANTILES.items():
            assert (values < row[name]).sum() <= (rank + 0.005) * len(values) + 1
            assert (values <= row[name]).sum() >= (rank - 0.005) * len(values) - 1


def test_approx_distinct_counts_are_within_five_percent(spark, tables, tmp_path):
    readings = pd.read_parquet(f"{tables}/readings.parquet", columns=READING_KEYS)

    def get_expected_count(start_date, end_date):
        samples = readings[readings.date.between(start_date, end_date)][
            ["sensor", "time_stamp"]
        ]
        return pytest.approx(len(samples.dropna().drop_duplicates()), rel=0.05, abs=2)

    actual = quality.approx_distinct_samples(spark, tables, str(tmp_path)).collect()
    assert {row.date: row.row_count for row in actual} == Counter(readings.date)
    for row in actual:
        assert row.day_samples == get_expected_count(row.date, row.date)
        assert row.week_samples == get_expected_count(
            row.date - timedelta(days=6), row.date
        )
        assert row.total_samples == get_expected_count(readings.date.min(), row.date)

    sketches_df = spark.read.parquet(f"{tmp_path}/sketches")
    estimate_df = profiling.estimate_samples_between(sketches_df, day(5), day(6))
    assert estimate_df.first().samples == get_expected_count(day(5), day(6))


def test_preview_samples_source_rows_and_assigns_weights(spark, awkward_tables):
    source_df = spark.read.parquet(f"{awkward_tables}/readings.parquet")
    source_counts = Counter(
        collect_rows(source_df, *READING_KEYS, "pm2_5_atm_a", "pm2_5_atm_b")
    )
    station_counts = Counter(row[0] for row in source_counts.elements())

    sampled = collect_rows(quality.station_preview_sample(spark, awkward_tables))
    assert Counter(row[:-1] for row in sampled) <= source_counts
    assert Counter((row[0], row[-1]) for row in sampled) == {
        (station, count / min(count, 100)): min(count, 100)
        for station, count in station_counts.items()
    }
    assert Counter(
        collect_rows(profiling.sample_per_station(source_df.repartition(5)))
    ) == Counter(sampled)
    assert Counter(
        collect_rows(profiling.sample_per_station(source_df, seed=1))
    ) != Counter(sampled)


def test_sampling_is_uniform_with_duplicate_rows(spark):
    rows = [
        reading(f"station {station_no}", at("01 00:00"), value)
        for station_no in range(30)
        for value in [*[0] * 150, *range(1, 301)]
    ]
    sampled_df = profiling.sample_per_station(make_df(spark, rows, "readings"))
    assert sampled_df.where("pm25_a = 0").count() == pytest.approx(1000, abs=90)
