"""A persistent index of document counts per line, stored as LSM-style levels of sorted runs.

Each batch is anti-joined against the existing *runs* to remove lines that are already common in any
one of them. The remainder is written as a level 0 run of sorted line hashes and their counts.
When a level has ``fanout`` runs, they are compacted into one run on the next level. After n batches
there are O(log n) runs, and each hash has been rewritten O(log n) times.

All runs use the same bucketing, so Spark can merge two runs bucket by bucket without a shuffle.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from motevault.session import get_task_count
from motevault.sources.storage import Location
from motevault.sources.tables import empty_table

_SCHEMA = "line_hash binary, n_documents bigint"
_COMMIT_MARKER = "_COMMITTED"
_RUN_NAME = re.compile(r"/level(\d+)-from(\d+)-to(\d+)-buckets(\d+)-min(\d+)-\w+$")


class Run(NamedTuple):
    """Metadata for a run covering batches ``first`` (inclusive) to ``end`` (exclusive)."""

    level: int
    first: int
    end: int
    buckets: int
    min_documents: int
    path: str


class LineIndex:
    """A single-writer index backed by the runs stored under ``path``.

    A run becomes visible only once committed, so a failed job is safe to retry. A line is common
    if it appears in at least ``min_documents`` documents, and ``buckets`` sets the number of merge
    tasks. The first batch fixes both settings for the lifetime of the index.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_documents: int = 10,
        fanout: int = 2,
        buckets: int | None = None,
    ) -> None:
        if fanout < 2:
            raise ValueError("It takes at least two runs to merge.")
        self._spark = spark
        self._folder = Location(spark, path)
        self._min_documents = min_documents
        self._fanout = fanout
        runs = self.runs()
        if runs and runs[0].min_documents != min_documents:
            raise ValueError(
                f"{path} counts lines up to {runs[0].min_documents} documents."
            )
        self._buckets = runs[0].buckets if runs else buckets or get_task_count(spark)

    def runs(self) -> list[Run]:
        """Return the active runs, oldest first. Together they cover each batch exactly once."""
        active_runs = []
        for run in sorted(self._stored_runs(), key=lambda run: (run.first, -run.end)):
            if not active_runs or run.first == active_runs[-1].end:
                active_runs.append(run)
        return active_runs

    def superseded(self) -> list[Run]:
        """Return the runs replaced by compaction. The index owner may delete their directories."""
        return sorted(set(self._stored_runs()) - set(self.runs()))

    def add(self, batch_id: int, counts_df: DataFrame) -> None:
        """Append a batch of ``n_documents`` counts by ``line_hash``, then compact the index.

        Batch ids are consecutive from 0. A batch that is already indexed is not counted again.
        """
        next_batch_id = max((run.end for run in self.runs()), default=0)
        if batch_id > next_batch_id:
            raise ValueError(
                f"Batch {next_batch_id} must be added before batch {batch_id}."
            )
        if batch_id == next_batch_id:
            self._write(self.undecided(counts_df), 0, batch_id, batch_id + 1)
        while runs_to_compact := self._full_level():
            self._write(
                self._merged(runs_to_compact),
                runs_to_compact[0].level + 1,
                runs_to_compact[0].first,
                runs_to_compact[-1].end,
            )

    def undecided(self, lines_df: DataFrame) -> DataFrame:
        """Return rows whose ``line_hash`` is not common in any run, without shuffling the runs."""
        lines_df = lines_df.repartition(self._buckets, "line_hash")
        for run in self.runs():
            lines_df = lines_df.join(
                self._common(self._read(run)).hint("merge"), "line_hash", "anti"
            )
        return lines_df

    def common(self, through_batch: int | None = None) -> DataFrame:
        """Return each ``line_hash`` whose total in `counts` is at least ``min_documents``."""
        return self._common(self.counts(through_batch))

    def counts(self, through_batch: int | None = None) -> DataFrame:
        """Return ``n_documents`` by ``line_hash`` over all batches, exact up to ``min_documents``.

        Raises `ValueError` if ``through_batch`` is set and the index contains later batches.
        """
        runs = self.runs()
        if through_batch is not None and runs and runs[-1].end > through_batch + 1:
            raise ValueError(
                f"The index already holds batches after batch {through_batch}."
            )
        return self._merged(runs) if runs else empty_table(self._spark, _SCHEMA)

    def _common(self, counts_df: DataFrame) -> DataFrame:
        return counts_df.filter(f"n_documents >= {self._min_documents}").select(
            "line_hash"
        )

    def _full_level(self) -> list[Run]:
        runs = self.runs()
        runs_by_level = (
            [run for run in runs if run.level == level]
            for level in {r.level for r in runs}
        )
        return next(
            (
                level_runs[: self._fanout]
                for level_runs in runs_by_level
                if len(level_runs) >= self._fanout
            ),
            [],
        )

    def _stored_runs(self) -> Iterator[Run]:
        for marker in self._folder.glob(f"level*/{_COMMIT_MARKER}"):
            path = marker.removesuffix(f"/{_COMMIT_MARKER}")
            yield Run(*map(int, _RUN_NAME.search(path).groups()), path)

    def _merged(self, runs: Sequence[Run]) -> DataFrame:
        """Merge runs newest first, so only small runs are shuffled when there are more than two."""
        return reduce(_merge_line_counts, map(self._read, reversed(runs)))

    def _write(
        self, counts_df: DataFrame, level: int, first_batch: int, end_batch: int
    ) -> None:
        settings = f"buckets{self._buckets}-min{self._min_documents}"
        attempt_id = uuid.uuid4().hex[:8]
        run_dir = (
            self._folder
            / f"level{level}-from{first_batch}-to{end_batch}-{settings}-{attempt_id}"
        )
        with self._table_name() as table:
            writer = counts_df.write.bucketBy(self._buckets, "line_hash").sortBy(
                "line_hash"
            )
            writer.saveAsTable(table, format="parquet", path=run_dir.path)
        (run_dir / _COMMIT_MARKER).touch()

    def _read(self, run: Run) -> DataFrame:
        escaped_path = run.path.replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({_SCHEMA}) USING parquet CLUSTERED BY (line_hash) "
                f"SORTED BY (line_hash) INTO {run.buckets} BUCKETS LOCATION '{escaped_path}'"
            )
            return self._spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit.

        Spark reads bucketing metadata only from its catalog. Dropping an external table keeps
        its files.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")


def _merge_line_counts(newer: DataFrame, older: DataFrame) -> DataFrame:
    # Use a join: Spark 4.1 incorrectly treats a union of bucketed scans as already grouped by key.
    joined_df = newer.alias("newer").join(
        older.alias("older").hint("merge"), "line_hash", "full"
    )
    return joined_df.selectExpr(
        "line_hash",
        "zeroifnull(newer.n_documents) + zeroifnull(older.n_documents) AS n_documents",
    )
