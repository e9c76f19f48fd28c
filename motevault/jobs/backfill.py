"""Backfill station-day partitions that the registry expects but are missing from the archive.

The archive is the only record of progress. A partition is complete once it contains a file. Days
that returned no readings are requested again by the next nightly run.
"""

import logging
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import islice, repeat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motevault.jobs.fetch import (
    REQUEST_KEY,
    HistoryError,
    compute_chunk_count,
    fetch_with_retries,
    get_landed_responses,
    split_requests,
)
from motevault.jobs.reporting import collect_examples
from motevault.operators import registry
from motevault.operators.inventory import merge_inventory
from motevault.operators.responses import (
    HAS_SAMPLES,
    IS_SOUND,
    normalize_readings,
    parse_responses,
    rejected_responses,
)
from motevault.schema import INVENTORY, MEASURES, STATION_DAY
from motevault.scratch import (
    cached,
    materialize_with_count,
    materialize_with_metrics,
    get_scratch_path,
    scratch_scope,
)
from motevault.sources.archive import list_partitions, write_archive
from motevault.sources.history import HistoryService
from motevault.sources.storage import Location
from motevault.sources.tables import append_new, read_or_empty

logger = logging.getLogger(__name__)

_ROW_COUNT = f"if({HAS_SAMPLES}, size(matrix), 0L)"


class RegistryError(Exception):
    """Raised when a registry page is unreadable in strict mode."""


@dataclass(frozen=True)
class Registry:
    """Deployment records, with counts of unreadable pages and invalid records in the export."""

    deployments: DataFrame
    unreadable_pages: int
    unusable_records: int


@dataclass(frozen=True)
class BackfillCounts:
    unreadable_pages: int
    unusable_records: int
    missing_days: int
    days_written: int = 0
    rows_written: int = 0
    empty_days: int = 0
    failed_requests: int = 0

    @property
    def unanswered_requests(self) -> int:
        return (
            self.missing_days
            - self.days_written
            - self.empty_days
            - self.failed_requests
        )


@dataclass(frozen=True)
class BackfillReport:
    """Results of a backfill run.

    ``archived_before`` is the inventory at the start of the run. ``answered_days`` holds the
    ``station``, ``date`` and ``row_count`` of every valid response. Empty days have no file.
    """

    counts: BackfillCounts
    archived_before: DataFrame
    answered_days: DataFrame

    def inventory(self, *, include_empty: bool = False) -> DataFrame:
        """Return the inventory after the run, optionally including days with empty responses."""
        new_days = (
            self.answered_days
            if include_empty
            else self.answered_days.filter("row_count > 0")
        )
        return merge_inventory(self.archived_before, new_days)


def load_registry(pages: DataFrame, *, strict: bool = False) -> Registry:
    """Load the registry once per run, reporting unreadable pages and invalid records."""
    unreadable_pages = registry.unreadable_pages(pages)
    unreadable_count = unreadable_pages.count()
    if unreadable_count:
        page_numbers = collect_examples(unreadable_pages, "page_no")
        message = f"{unreadable_count} registry page(s) are unreadable, among them {page_numbers}"
        if strict:
            raise RegistryError(message)
        logger.warning(message)

    deployments, unusable_count = materialize_with_count(
        registry.read_deployments(pages), where=~F.expr(registry.IS_USABLE)
    )
    if unusable_count:
        logger.warning(
            "%d registry record(s) lack a station, a sensor or a start", unusable_count
        )
    return Registry(deployments, unreadable_count, unusable_count)


@dataclass(frozen=True)
class Backfill:
    """Incremental backfill of the archive at ``root``, safe to rerun nightly.

    Raw responses land in ``work_folder/responses``. Invalid responses are copied to
    ``work_folder/quarantine`` with a rejection reason. ``listed_days`` holds station-days to treat
    as archived in addition to those at ``root``. With ``strict``, a failed request raises
    `HistoryError` once the days fetched so far have been written.
    """

    registry: Registry
    service: HistoryService
    root: str
    work_folder: str
    listed_days: DataFrame | None = None
    strict: bool = False
    source_names: Sequence[str] = MEASURES

    def run(
        self,
        run_date: date,
        *,
        chunks: int | None = None,
        max_chunks: int | None = None,
    ) -> BackfillReport:
        """Archive the missing days before ``run_date``.

        ``chunks`` is the number of separately committed chunks, derived from the service's rate
        limit by default. ``max_chunks`` stops early, leaving the remaining days for the next run.
        """
        spark = self.registry.deployments.sparkSession
        archived_days = list_partitions(spark, self.root)
        if self.listed_days is not None:
            archived_days = merge_inventory(archived_days, self.listed_days)
        expected_days = registry.claim_station_days(self.registry.deployments, run_date)
        requests, missing_count = materialize_with_count(
            registry.plan_requests(
                registry.find_missing_partitions(expected_days, archived_days),
                self.source_names,
            )
        )

        totals = Counter()
        answered_days_path = get_scratch_path(spark, "answered-days")
        landing_path = f"{self.work_folder}/responses/{run_date}"
        chunks = chunks or compute_chunk_count(missing_count, self.service)
        for chunk, previous_responses in islice(
            _iter_request_chunks(requests, landing_path, chunks), max_chunks
        ):
            with scratch_scope(spark):
                responses = fetch_with_retries(
                    chunk,
                    self.service,
                    landing_path,
                    previous_responses,
                    stop_on_error=self.strict,
                )
                totals.update(self._archive(responses, answered_days_path))
            if self.strict and totals["failed_requests"]:
                raise HistoryError(
                    f"{totals['failed_requests']} request(s) failed; see {self.quarantine}"
                )

        counts = BackfillCounts(
            self.registry.unreadable_pages,
            self.registry.unusable_records,
            missing_count,
            **totals,
        )
        _log_counts(run_date, counts)
        answered_days = read_or_empty(
            spark, answered_days_path, f"{INVENTORY}, row_count bigint"
        )
        return BackfillReport(counts, archived_days, answered_days)

    @property
    def quarantine(self) -> str:
        return f"{self.work_folder}/quarantine"

    def _archive(self, responses: DataFrame, answered_days_path: str) -> dict[str, int]:
        """Validate and archive one chunk, record its valid station-days, and return its metrics."""
        # Valid bodies are already parsed into `matrix`; null them out to avoid storing them twice.
        validated = parse_responses(responses).withColumns(
            {
                "body": F.expr(f"if({IS_SOUND}, NULL, body)"),
                "row_count": F.expr(_ROW_COUNT),
            }
        )
        with cached(validated) as parsed:
            outcomes, metrics = materialize_with_metrics(
                parsed.drop("header", "time_slot", "matrix"),
                days_written=F.expr(f"count_if({HAS_SAMPLES})"),
                rows_written=F.expr("coalesce(sum(row_count), 0)"),
                empty_days=F.expr("count_if(verdict = 'empty')"),
                failed_requests=F.expr(f"count_if(NOT {IS_SOUND})"),
            )
            if metrics["failed_requests"]:
                rejected = rejected_responses(outcomes)
                append_new(rejected, self.quarantine, ["response_id", *REQUEST_KEY])
            if metrics["days_written"]:
                write_archive(normalize_readings(parsed, self.source_names), self.root)
        valid_days = outcomes.filter(IS_SOUND).select(*STATION_DAY, "row_count")
        valid_days.write.mode("append").parquet(answered_days_path)
        return metrics


def _iter_request_chunks(
    requests: DataFrame, landing_path: str, chunks: int
) -> Iterator[tuple[DataFrame, DataFrame | None]]:
    """Pair each request chunk with its landed responses, or None on the first run for a date."""
    previous_responses = repeat(None, chunks)
    if Location(requests.sparkSession, landing_path).exists():
        previous_responses = split_requests(
            get_landed_responses(requests, landing_path), chunks
        )
    return zip(split_requests(requests, chunks), previous_responses, strict=True)


def _log_counts(run_date: date, counts: BackfillCounts) -> None:
    logger.info("Backfill for %s: %s", run_date, counts)
    if counts.failed_requests or counts.unanswered_requests:
        logger.warning(
            "%d request(s) failed and %d have no answer; their days stay missing",
            counts.failed_requests,
            counts.unanswered_requests,
        )
