import csv

import pytest

from motevault.functions.measures import UNBOUNDED_RANGE
from motevault.jobs import publishing
from motevault.plans.inputs import Inputs
from motevault.schema import MEASURES, READING_COLUMNS
from tests.awkward import MALFORMED_BODIES
from tests.support import assert_same_rows, at, day, make_df, reading, collect_rows


def test_quarantine_preserves_response_bodies_and_is_idempotent(
    spark, awkward_tables, tmp_path
):
    responses_df = Inputs(spark, awkward_tables).table("history_responses")
    for _ in range(2):
        publishing.quarantine_responses(responses_df, f"{tmp_path}/quarantine")
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert_same_rows(
        collect_rows(quarantine_df.filter("status = 200"), "body", "verdict"),
        MALFORMED_BODIES.items(),
    )


def test_only_out_of_range_values_are_set_to_null(spark, tmp_path):
    limits = dict.fromkeys(MEASURES, UNBOUNDED_RANGE) | {
        "voc_a": (0.0, 5.0),
        "voc_b": (0.0, 5.0),
    }
    rows = [
        reading("a", at("01 01:00"), -9, voc_a=5, voc_b=5.1),
        reading("a", at("01 02:00")),
        reading("a", None, 1, voc_a=-1),
    ]
    violations_df = publishing.publish_validated(
        make_df(spark, rows, "readings"),
        limits,
        f"{tmp_path}/cleaned",
        f"{tmp_path}/violations",
    )
    assert_same_rows(
        collect_rows(violations_df, "variable_name", "reason"),
        [("voc_b", "too_high"), (None, "no_values"), (None, "no_time")],
    )
    cleaned_df = spark.read.parquet(f"{tmp_path}/cleaned")
    assert cleaned_df.columns == READING_COLUMNS
    assert collect_rows(cleaned_df, "pm2_5_atm_a", "voc_a", "voc_b") == [
        (-9.0, 5.0, None)
    ]


def test_report_round_trips_through_standard_csv_parser(spark, tmp_path):
    rows = [reading(' a,"b"\n\\ ', at("07 14:05:09.9"), 1234.5), reading("007", None)]
    exported_df = publishing.export_table(
        make_df(spark, rows, "readings"), f"{tmp_path}/report"
    )
    parsed_rows = []
    for path in (tmp_path / "report").glob("*.csv"):
        with path.open(newline="") as file:
            header, *records = csv.reader(file)
        assert header == READING_COLUMNS
        parsed_rows += map(tuple, records)
    assert_same_rows(parsed_rows, collect_rows(exported_df))
