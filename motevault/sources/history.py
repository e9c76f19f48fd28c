"""Clients for the history service, which returns a raw JSON response per sensor-day request.

`LiveHistory` calls a transport from the executors under a global rate limit. `RecordedHistory`
replays a table of recorded responses, so an archive can be rebuilt without network access.
"""

import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http import HTTPStatus
from http.client import HTTPException
from itertools import batched
from typing import Any, NamedTuple, Protocol
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motevault.operators.responses import latest_answers
from motevault.schema import HISTORY_RESPONSES, RESPONSE_COLUMNS
from motevault.scratch import materialize_with_count

# Broadcast up to this many response metadata rows (~100 bytes each); above it, shuffle the bodies.
MAX_BROADCAST_ANSWERS = 500_000

_SENSOR_DAY = ["sensor", "date"]
_REQUEST_PARAMETERS = ("start_timestamp", "end_timestamp", "average", "fields")
_RESPONSES_PER_BATCH = 256
_RESPONSE_BATCH = pa.schema(
    {
        "response_id": pa.int64(),
        "station": pa.string(),
        "date": pa.date32(),
        "sensor": pa.string(),
        "received_at": pa.timestamp("us", "UTC"),
        "status": pa.int32(),
        "body": pa.string(),
    }
)


class TransportResponse(NamedTuple):
    """A response returned by a transport. Status and body are both None on a timeout."""

    status: int | None
    body: str | None
    response_id: int | None = None
    received_at: datetime | None = None


# Takes one row of `plan_requests` as a mapping; returns None if the service has no response for it.
Transport = Callable[[Mapping[str, Any]], TransportResponse | None]


@dataclass(frozen=True)
class RateLimit:
    """A global limit of ``per_second`` requests per second, shared by all ``workers``."""

    per_second: float = 1.0
    workers: int = 1

    def __post_init__(self) -> None:
        if self.per_second <= 0 or self.workers < 1:
            raise ValueError(
                "A rate limit needs a positive rate and at least one worker"
            )

    def wait_for_turn(self, worker_id: int) -> None:
        """Sleep until this worker's next time slot.

        Wall-clock time is divided into single-request slots, assigned round-robin. Workers need no
        coordination, and a retried task reuses the slots of the failed attempt.
        """
        cycle_seconds = self.workers / self.per_second
        time.sleep(
            cycle_seconds - (time.time() - worker_id / self.per_second) % cycle_seconds
        )


class HistoryService(Protocol):
    limit: RateLimit | None

    def answer(
        self, requests_df: DataFrame, *, stop_on_error: bool = False
    ) -> DataFrame:
        """Return at most one ``history_responses`` row per request.

        With ``stop_on_error``, a worker stops sending requests after its first error status.
        """


@dataclass(frozen=True)
class LiveHistory:
    """A history service that calls the transport once per request."""

    transport: Transport
    limit: RateLimit = RateLimit()

    def answer(
        self, requests_df: DataFrame, *, stop_on_error: bool = False
    ) -> DataFrame:
        if (
            requests_df.sparkSession.conf.get("spark.speculation", "false").lower()
            == "true"
        ):
            raise RuntimeError(
                "Turn spark.speculation off: copies of tasks would exceed the rate."
            )
        return _fetch_with_rate_limit(
            requests_df, self.transport, self.limit, stop_on_error
        )


@dataclass(frozen=True)
class RecordedHistory:
    """A history service that replays the latest recorded response for each sensor and date."""

    responses: DataFrame
    limit: RateLimit | None = None

    def answer(
        self, requests_df: DataFrame, *, stop_on_error: bool = False
    ) -> DataFrame:
        """Select and rate-limit responses using only their metadata, then join the bodies by id."""
        matching_df = self.responses.join(requests_df, _SENSOR_DAY, "left_semi")
        latest_df = latest_answers(matching_df.drop("station", "body"))
        calls_df = requests_df.select("station", *_SENSOR_DAY).join(
            latest_df, _SENSOR_DAY, "left"
        )
        if self.limit is not None:
            calls_df = _fetch_with_rate_limit(
                calls_df, _replay_response, self.limit, stop_on_error
            )
        metadata_df, count = materialize_with_count(
            calls_df.filter("response_id IS NOT NULL").drop("body")
        )
        metadata_df = (
            F.broadcast(metadata_df) if count <= MAX_BROADCAST_ANSWERS else metadata_df
        )
        bodies_df = self.responses.select("response_id", "body")
        return bodies_df.join(metadata_df, "response_id").select(*RESPONSE_COLUMNS)


@dataclass(frozen=True)
class HttpTransport:
    """Sends each request as a GET to ``url``, replacing ``{sensor}`` with the sensor id.

    Pass credentials in ``headers``, which are never exposed in a column or query plan.
    """

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 60.0

    def __call__(self, request: Mapping[str, Any]) -> TransportResponse:
        endpoint = self.url.format(sensor=quote(request["sensor"], safe=""))
        query = urlencode({name: request[name] for name in _REQUEST_PARAMETERS})
        http_request = Request(f"{endpoint}?{query}", headers=dict(self.headers))
        try:
            with urlopen(http_request, timeout=self.timeout_seconds) as response:
                return TransportResponse(
                    response.status, response.read().decode(errors="replace")
                )
        except HTTPError as error:
            return TransportResponse(error.code, error.read().decode(errors="replace"))
        except (OSError, HTTPException):
            return TransportResponse(None, None)


def _replay_response(call: Mapping[str, Any]) -> TransportResponse | None:
    return (
        None
        if call["response_id"] is None
        else TransportResponse(*map(call.get, TransportResponse._fields))
    )


def _fetch_with_rate_limit(
    requests_df: DataFrame,
    transport: Transport,
    rate_limit: RateLimit,
    stop_on_error: bool,
) -> DataFrame:
    def iter_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
        worker_id = TaskContext.get().partitionId()
        for batch in batches:
            for request in batch.to_pylist():
                rate_limit.wait_for_turn(worker_id)
                response = transport(request)
                if response is None:
                    continue
                if response.response_id is None:
                    response = TransportResponse(
                        response.status,
                        response.body,
                        time.time_ns(),
                        datetime.now(UTC),
                    )
                yield request | response._asdict()
                if stop_on_error and response.status != HTTPStatus.OK:
                    return

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_responses(batches), _RESPONSES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(rows), _RESPONSE_BATCH)

    partitioned_df = requests_df.repartition(
        rate_limit.workers, "station", "date"
    ).sortWithinPartitions("date")
    return partitioned_df.mapInArrow(fetch_partition, HISTORY_RESPONSES)
