import json
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from motevault.jobs import backfill as backfill_module
from motevault.jobs.backfill import (
    Backfill,
    BackfillCounts,
    RegistryError,
    load_registry,
)
from motevault.jobs.fetch import HistoryError
from motevault.sources.history import RecordedHistory
from tests.support import (
    body,
    get_parquet_mtimes,
    day,
    make_df,
    page,
    record,
    make_response,
    collect_rows,
)

RUN_DATE = day(6)
PAGES = [
    page(0, record("a", "s1", day(1)), record("b", None, day(1))),
    # Synthetic page with truncated JSON.
    {"page_no": 1, "body": '{"records": ['},
]
# Days 1 and 2 have samples, day 3 is empty, day 4 returns an HTTP error and day 5 has no response.
RESPONSES = [
    make_response(1, "a", day(1), body([[2, 1.0], [1, 2.0]])),
    make_response(2, "a", day(2), body([[3, 3.0]])),
    make_response(3, "a", day(3), body([])),
    make_response(4, "a", day(4), "{}", status=500),
]


@pytest.fixture(scope="module")
def registry(spark):
    return load_registry(make_df(spark, PAGES, "registry_pages"))


@pytest.fixture
def job(spark, registry, tmp_path) -> Backfill:
    service = RecordedHistory(make_df(spark, RESPONSES, "history_responses"))
    return Backfill(registry, service, f"{tmp_path}/archive", f"{tmp_path}/work")


def test_backfill_reports_counts_and_is_idempotent(spark, job):
    counts = job.run(RUN_DATE).counts
    assert counts == BackfillCounts(
        unreadable_pages=1,
        unusable_records=1,
        missing_days=5,
        days_written=2,
        rows_written=3,
        empty_days=1,
        failed_requests=1,
    )
    assert counts.unanswered_requests == 1
    initial_mtimes = get_parquet_mtimes(job.root) | get_parquet_mtimes(job.quarantine)

    assert job.run(RUN_DATE).counts.days_written == 0
    assert (
        get_parquet_mtimes(job.root) | get_parquet_mtimes(job.quarantine)
        == initial_mtimes
    )
    quarantined_df = spark.read.parquet(job.quarantine)
    assert collect_rows(quarantined_df, "response_id", "body", "verdict") == [
        (4, "{}", "http_error")
    ]


def test_backfill_unpersists_cached_data_on_failure_and_success(
    spark, job, monkeypatch
):
    def get_cached_rdd_ids():
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    def fail_write(readings, root):
        raise ConnectionError("storage went away")

    initial_rdd_ids = get_cached_rdd_ids()
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(backfill_module, "write_archive", fail_write)
        job.run(RUN_DATE)
    assert get_cached_rdd_ids() <= initial_rdd_ids
    assert job.run(RUN_DATE).counts.days_written == 2
    assert get_cached_rdd_ids() <= initial_rdd_ids


def test_strict_mode_raises_on_malformed_registry_page(spark):
    with pytest.raises(RegistryError, match=r"\[1\]"):
        load_registry(make_df(spark, PAGES, "registry_pages"), strict=True)
