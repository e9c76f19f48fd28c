import io
import re
import time
from itertools import pairwise
from pathlib import Path
from urllib.error import HTTPError

import pytest
from pyspark import TaskContext

from motevault.jobs import fetch
from motevault.sources import history
from motevault.sources.history import (
    HttpTransport,
    LiveHistory,
    RateLimit,
    TransportResponse,
)
from tests.support import (
    body,
    get_parquet_mtimes,
    day,
    make_df,
    make_response,
    collect_rows,
)


def make_requests_df(spark, *days: int):
    rows = [
        {"station": "a", "date": day(day_number), "sensor": "s1"} for day_number in days
    ]
    return make_df(spark, rows, "station string, date date, sensor string")


def make_logging_transport(log_path: Path, failing_day: int | None = None):
    """Build a fake transport that returns the day number and logs timestamped calls to a file."""

    def transport(request):
        day_number = request["date"].day
        with log_path.open("a") as log_file:
            log_file.write(f"{day_number} {time.time()}\n")
        return TransportResponse(
            500 if day_number == failing_day else 200, f"day {day_number}"
        )

    return transport


def read_call_log(log_path: Path) -> list[tuple[int, float]]:
    return [
        (int(n), float(ts))
        for n, ts in map(str.split, log_path.read_text().splitlines())
    ]


def test_rate_limit_applies_across_all_workers(spark, tmp_path):
    service = LiveHistory(
        make_logging_transport(tmp_path / "log"), RateLimit(per_second=10, workers=4)
    )
    landed_df = fetch.fetch_history(
        make_requests_df(spark, *range(1, 21)), service, f"{tmp_path}/landing"
    )

    assert sorted(collect_rows(landed_df, "date", "body")) == [
        (day(n), f"day {n}") for n in range(1, 21)
    ]
    call_times = sorted(ts for _, ts in read_call_log(tmp_path / "log"))
    assert len(call_times) == 20
    assert all(later - earlier > 0.4 for earlier, later in pairwise(call_times[::5]))


def test_strict_fetch_stops_on_error_and_resumes_without_refetching(spark, tmp_path):
    service = LiveHistory(
        make_logging_transport(tmp_path / "log", failing_day=2), RateLimit(1000)
    )
    requests_df = make_requests_df(spark, 1, 2, 3, 4)
    landing_dir = f"{tmp_path}/landing"
    with pytest.raises(fetch.HistoryError, match="status 500"):
        fetch.fetch_history(requests_df, service, landing_dir, strict=True)
    assert sorted(
        collect_rows(fetch.get_landed_responses(requests_df, landing_dir), "status")
    ) == [(200,), (500,)]

    assert (
        fetch.fetch_history(requests_df, service, landing_dir, strict=True).count() == 4
    )
    assert [day_number for day_number, _ in read_call_log(tmp_path / "log")] == [
        1,
        2,
        3,
        4,
    ]


def test_retries_only_failed_or_malformed_responses(spark, tmp_path):
    # The truncated body is synthetic test data.
    initial_responses = {
        1: TransportResponse(200, body([])),
        2: TransportResponse(200, "{"),
        3: TransportResponse(None, None),
    }
    requests_df = make_requests_df(spark, *initial_responses)
    landing_dir = f"{tmp_path}/landing"
    for transport in (
        lambda request: initial_responses[request["date"].day],
        lambda _: TransportResponse(200, "again"),
    ):
        service = LiveHistory(transport, RateLimit(999))
        previous_df = fetch.get_landed_responses(requests_df, landing_dir)
        landed_df = fetch.fetch_with_retries(
            requests_df, service, landing_dir, previous_df
        )
    assert [text for _, text in sorted(collect_rows(landed_df, "date", "body"))] == [
        body([]),
        "again",
        "again",
    ]


def test_task_retry_does_not_write_duplicates(spark, tmp_path):
    def transport(request):
        if request["date"].day == 3 and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")
        return TransportResponse(200, "")

    service = LiveHistory(transport, RateLimit(1000, workers=2))
    fetch.fetch_history(
        make_requests_df(spark, 1, 2, 3, 4), service, f"{tmp_path}/landing"
    )
    landed_df = spark.read.parquet(f"{tmp_path}/landing")
    assert sorted(collect_rows(landed_df, "date")) == [(day(n),) for n in (1, 2, 3, 4)]


def test_chunk_does_not_read_output_of_other_chunks(spark, tmp_path):
    service = LiveHistory(lambda _: TransportResponse(200, ""), RateLimit(999))
    fetch.fetch_with_retries(make_requests_df(spark, 1), service, str(tmp_path))
    for file in get_parquet_mtimes(tmp_path):
        Path(file).write_text("reading this would fail")
    landed_df = fetch.fetch_with_retries(
        make_requests_df(spark, 2), service, str(tmp_path)
    )
    assert collect_rows(landed_df, "date") == [(day(2),)]


def test_single_worker_output_is_read_as_multiple_partitions(spark, tmp_path):
    requests_df = spark.range(2_500).selectExpr(
        "string(id) AS station", f"DATE '{day(1)}' AS date", "string(id) AS sensor"
    )
    service = LiveHistory(
        lambda request: TransportResponse(200, request["sensor"]),
        RateLimit(99_999, workers=1),
    )
    landed_df = fetch.fetch_with_retries(requests_df, service, str(tmp_path))
    assert sorted(collect_rows(landed_df, "body")) == sorted(
        collect_rows(requests_df, "sensor")
    )
    assert landed_df.rdd.getNumPartitions() >= min(
        3, spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize("limit", [None, RateLimit(999)])
def test_recorded_bodies_avoid_shuffles_and_python_udfs(spark, settings, capsys, limit):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    recorded = [
        make_response(n, "elsewhere", day(1 + n // 2), f"body {n}") for n in range(4)
    ]
    service = history.RecordedHistory(
        make_df(spark, recorded, "history_responses"), limit
    )
    responses_df = service.answer(make_requests_df(spark, 1, 9))
    assert collect_rows(responses_df, "response_id", "station", "body") == [
        (1, "a", "body 1")
    ]
    responses_df.explain()
    assert not re.search("hashpartitioning|Arrow", capsys.readouterr().out)


def test_split_requests_assigns_each_request_to_one_chunk(spark):
    requests_df = make_requests_df(spark, *range(1, 31))
    chunks = [collect_rows(chunk) for chunk in fetch.split_requests(requests_df, 3)]
    assert all(chunks)
    assert sorted(row for chunk in chunks for row in chunk) == sorted(
        collect_rows(requests_df)
    )
    assert (
        fetch.compute_chunk_count(2000, LiveHistory(print, RateLimit(per_second=1)))
        == 3
    )


@pytest.mark.parametrize("arguments", [(0, 1), (1, 0)])
def test_rate_limit_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError, match="rate limit"):
        RateLimit(*arguments)


REQUEST = {
    "sensor": "7/1",
    "start_timestamp": 0,
    "end_timestamp": 9,
    "average": 0,
    "fields": "a,b",
}
# The URL and API key are dummy values.
TRANSPORT = HttpTransport("https://history.example/{sensor}", {"Key": "made-up-key"})


def test_http_transport_sends_request_and_omits_headers_from_repr(monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append((request.full_url, request.headers))
        response = io.BytesIO("ü".encode())
        response.status = 200
        return response

    monkeypatch.setattr(history, "urlopen", fake_urlopen)
    assert TRANSPORT(REQUEST) == TransportResponse(200, "ü")
    query = "start_timestamp=0&end_timestamp=9&average=0&fields=a%2Cb"
    assert sent_requests == [
        (f"https://history.example/7%2F1?{query}", {"Key": "made-up-key"})
    ]
    assert "made-up-key" not in repr(TRANSPORT)


@pytest.mark.parametrize(
    ("failure", "reply"),
    [
        (
            HTTPError("", 429, "", {}, io.BytesIO(b"slow down")),
            TransportResponse(429, "slow down"),
        ),
        (TimeoutError(), TransportResponse(None, None)),
    ],
)
def test_http_transport_converts_exceptions_to_responses(monkeypatch, failure, reply):
    def fake_urlopen(request, timeout):
        raise failure

    monkeypatch.setattr(history, "urlopen", fake_urlopen)
    assert TRANSPORT(REQUEST) == reply
