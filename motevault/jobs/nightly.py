"""Nightly job that backfills the archive and then publishes its manifest."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motevault.jobs.backfill import Backfill, BackfillReport
from motevault.jobs.publishing import mirror_daily_files
from motevault.operators.manifest import build_manifest
from motevault.sources.manifest import Manifest, read_manifest, write_manifest


@dataclass(frozen=True)
class NightlyReport:
    backfill: BackfillReport
    manifest: Manifest

    def stations(self) -> DataFrame:
        """Return the published stations with counts of the days and rows added by this run."""
        run_counts = self.backfill.answered_days.groupBy(
            F.col("station").alias("id")
        ).agg(
            F.expr("count_if(row_count > 0) AS days_written"),
            F.expr("sum(row_count) AS rows_written"),
            F.expr("count_if(row_count = 0) AS empty_days"),
        )
        return self.manifest.stations.join(run_counts, "id", "left").fillna(
            0, run_counts.columns[1:]
        )


@dataclass(frozen=True)
class Publication:
    """Publishing configuration for a nightly run.

    ``bucket_base`` is the base URL from which clients read the data. If ``daily_files`` is set,
    each day is mirrored to that directory under the file name that browser clients expect.
    ``list_empty_days`` also lists days for which the service reported no samples, even though
    they have no file.
    """

    manifest_path: str
    bucket_base: str
    daily_files: str | None = None
    list_empty_days: bool = True


def run_nightly(
    backfill: Backfill,
    run_date: date,
    station_meta: DataFrame,
    publication: Publication,
) -> NightlyReport:
    """Run ``backfill`` and publish the manifest last, so it never references unwritten data."""
    spark = station_meta.sparkSession
    report = backfill.run(run_date)
    if publication.daily_files:
        mirror_daily_files(
            spark, backfill.root, publication.daily_files, backfill.source_names
        )

    inventory = report.inventory(include_empty=publication.list_empty_days)
    stations = build_manifest(backfill.registry.deployments, inventory, station_meta)
    write_manifest(stations, publication.manifest_path, publication.bucket_base)
    return NightlyReport(report, read_manifest(spark, publication.manifest_path))
