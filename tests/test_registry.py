import json

from motevault.operators import registry
from motevault.sources.exports import read_registry_export
from tests.support import assert_same_rows, day, make_df, page, record, collect_rows


def deployments(spark, *records):
    return registry.read_deployments(
        make_df(spark, [page(0, *records)], "registry_pages")
    )


def test_expected_station_days_end_yesterday(spark):
    deployments_df = deployments(
        spark, *(record(f"from {n}", n, day(n)) for n in (14, 15, 16))
    )
    station_days_df = registry.claim_station_days(deployments_df, day(15))
    assert collect_rows(station_days_df, "station", "date") == [("from 14", day(14))]


def test_first_listed_deployment_takes_precedence_on_overlapping_days(spark):
    deployments_df = deployments(
        spark,
        record("a", "first", day(3)),
        record("a", "second", day(1)),
        record("a", 3, day(4)),
    )
    assert_same_rows(
        collect_rows(
            registry.claim_station_days(deployments_df, day(5)), "date", "sensor"
        ),
        [(day(1), "second"), (day(2), "second"), (day(3), "first"), (day(4), "first")],
    )
    assert collect_rows(
        registry.get_first_deployment(deployments_df), "deployment_date"
    ) == [(day(3),)]


def test_unreadable_pages_include_malformed_but_not_empty_pages(spark):
    # The malformed pages are synthetic test data.
    bodies = [
        "{}",
        '{"records": []}',
        '{"records": {}}',
        '{"records": [',
        '{}], "more": [1',
    ]
    rows = [{"page_no": page_no, "body": body} for page_no, body in enumerate(bodies)]
    pages_df = make_df(spark, rows, "registry_pages")
    assert_same_rows(
        collect_rows(registry.unreadable_pages(pages_df), "page_no"), [(2,), (3,), (4,)]
    )
    assert registry.read_deployments(pages_df).isEmpty()


def test_exported_pages_are_ordered_by_file_name(spark, tmp_path):
    for name in "cab":
        content = {"records": [record("station", name, day(1))]}
        (tmp_path / f"{name}.json").write_text(json.dumps(content, indent=2))
    deployments_df = registry.read_deployments(
        read_registry_export(spark, str(tmp_path))
    )
    assert_same_rows(
        collect_rows(deployments_df, "page_no", "sensor"),
        [(1, "a"), (2, "b"), (3, "c")],
    )
