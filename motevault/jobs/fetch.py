"""Fetch raw history into a landing directory to avoid repeating requests.

Each chunk of requests writes to a new subdirectory and reads back only its own output. Responses
landed by previous runs are looked up once for all chunks.
"""

import math
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motevault.operators.ranking import first_per_key
from motevault.operators.responses import IS_SOUND, parse_responses
from motevault.schema import HISTORY_RESPONSES, RESPONSE_COLUMNS, STATION_DAY
from motevault.scratch import materialize_with_count, get_scratch_path, scratch_scope
from motevault.sources.history import HistoryService
from motevault.sources.tables import read_or_empty

REQUEST_KEY = ["station", "date", "sensor"]

# Approximate commit interval for a rate-limited fetch, which bounds the work lost in a crash.
COMMIT_INTERVAL_SECONDS = 900

# Parsing costs far more than writing. Small files spread it over all cores, even with few writers.
_RESPONSES_PER_FILE = 1_000


class HistoryError(Exception):
    """Raised when a history request fails in strict mode."""


def fetch_history(
    requests: DataFrame,
    service: HistoryService,
    landing_path: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Fetch and land any missing responses, then return the latest response for each request.

    With ``strict``, an error status raises `HistoryError`. Responses received so far remain in the
    landing directory, and a restart resumes with the remaining requests.
    """
    landed = read_or_empty(requests.sparkSession, landing_path, HISTORY_RESPONSES)
    pending, pending_count = materialize_with_count(
        requests.join(landed, REQUEST_KEY, "left_anti")
    )
    for chunk in split_requests(pending, compute_chunk_count(pending_count, service)):
        with scratch_scope(requests.sparkSession):
            new_responses = _land_responses(
                service.answer(chunk, stop_on_error=strict), landing_path
            )
        if strict and (failure := new_responses.filter("NOT status <=> 200").first()):
            raise HistoryError(
                f"Sensor {failure.sensor} on {failure.date} got status {failure.status}"
            )
    return get_landed_responses(requests, landing_path)


def fetch_with_retries(
    requests: DataFrame,
    service: HistoryService,
    landing_path: str,
    previous_responses: DataFrame | None = None,
    *,
    stop_on_error: bool = False,
) -> DataFrame:
    """Fetch and land one chunk, then return the latest response for each request.

    ``previous_responses`` comes from `get_landed_responses`. Requests that already have a valid
    response are skipped.
    """
    if previous_responses is None:
        return _land_responses(
            service.answer(requests, stop_on_error=stop_on_error), landing_path
        )
    pending = requests.join(
        parse_responses(previous_responses).filter(IS_SOUND), REQUEST_KEY, "left_anti"
    )
    responses = service.answer(pending, stop_on_error=stop_on_error)
    new_responses = _land_responses(
        responses.join(previous_responses, ["response_id", *REQUEST_KEY], "left_anti"),
        landing_path,
    )
    return _get_latest_responses(previous_responses.unionByName(new_responses))


def get_landed_responses(requests: DataFrame, landing_path: str) -> DataFrame:
    """Return the latest landed response for each request that has one."""
    landed = read_or_empty(requests.sparkSession, landing_path, HISTORY_RESPONSES)
    return _get_latest_responses(
        landed.join(requests, REQUEST_KEY, "left_semi").select(*RESPONSE_COLUMNS)
    )


def get_request_outcomes(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Classify each request as ``fetched``, ``failed`` or ``unanswered``."""
    response_metadata = responses.selectExpr(
        *REQUEST_KEY,
        "response_id",
        "status",
        "bigint(octet_length(body)) AS body_bytes",
    )
    outcome_sql = """
        CASE
            WHEN response_id IS NULL THEN 'unanswered'
            WHEN status = 200 THEN 'fetched'
            ELSE 'failed'
        END AS outcome"""
    return (
        requests.select(*REQUEST_KEY)
        .join(response_metadata, REQUEST_KEY, "left")
        .selectExpr("*", outcome_sql)
    )


def compute_chunk_count(request_count: int, service: HistoryService) -> int:
    """Compute the number of separately committed chunks from the service's rate limit."""
    if service.limit is None:
        return min(request_count, 1)
    return math.ceil(
        request_count / (service.limit.per_second * COMMIT_INTERVAL_SECONDS)
    )


def split_requests(df: DataFrame, num_chunks: int) -> Iterator[DataFrame]:
    """Hash-partition requests or responses by station-day into chunks of similar size.

    The input is scanned once, regardless of the number of chunks.
    """
    if num_chunks <= 1:
        yield from [df] * num_chunks
        return
    scratch_path = get_scratch_path(df.sparkSession, "chunks")
    chunked_df = df.withColumn(
        "chunk", F.pmod(F.xxhash64(*STATION_DAY), F.lit(num_chunks))
    )
    chunked_df.hint("rebalance", "chunk").write.partitionBy("chunk").parquet(
        scratch_path
    )
    for chunk_id in range(num_chunks):
        yield read_or_empty(
            df.sparkSession, f"{scratch_path}/chunk={chunk_id}", df.schema.toDDL()
        )


def _land_responses(responses: DataFrame, landing_path: str) -> DataFrame:
    output_path = f"{landing_path}/part={uuid.uuid4()}"
    responses.write.option("maxRecordsPerFile", _RESPONSES_PER_FILE).parquet(
        output_path
    )
    return responses.sparkSession.read.schema(HISTORY_RESPONSES).parquet(output_path)


def _get_latest_responses(responses: DataFrame) -> DataFrame:
    return first_per_key(responses, REQUEST_KEY, [F.desc("response_id")])
