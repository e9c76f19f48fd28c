"""File source and trigger configuration shared by the streaming jobs.

No job uses a watermark: backfilled days can be arbitrarily old, so late rows are never dropped.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from motevault.scratch import scratch_scope
from motevault.session import configure, set_defaults

# State is never evicted, so keep it on disk in RocksDB and upload only the changelog per batch.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamRunner:
    """Runs one streaming job, resuming from ``checkpoint`` on restart.

    By default the job processes all available data and stops, which suits a scheduler. With a
    trigger ``interval`` such as ``"1 minute"`` it keeps running.
    """

    spark: SparkSession
    checkpoint: str
    interval: str | None = None
    max_files_per_batch: int | None = None

    def follow(self, landing_path: str, schema: str) -> DataFrame:
        """Read the Parquet files arriving under ``landing_path`` as a stream, oldest first."""
        reader = configure(self.spark).readStream.schema(schema)
        if self.max_files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader.option("recursiveFileLookup", True).parquet(landing_path)

    def for_each_batch(
        self, stream_df: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Pass each batch's new or updated rows to ``handler``, with at-least-once semantics."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                handler(batch_df, batch_id)

        set_defaults(self.spark, _STATE_SETTINGS)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )


class LiveTable(Protocol):
    """A table stored at ``path`` and incrementally updated by a streaming job."""

    def __init__(self, spark: SparkSession, path: str) -> None: ...

    def follow(self, runner: StreamRunner, landing_path: str) -> StreamingQuery:
        """Start a query that updates the table from files arriving in ``landing_path``."""

    def read(self) -> DataFrame:
        """Return the table as of the last completed batch."""
