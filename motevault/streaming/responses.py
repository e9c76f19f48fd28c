"""Streaming jobs over raw history responses. Both deduplicate against their own output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from motevault.functions.clock import utc_day
from motevault.operators.ranking import first_per_key
from motevault.operators.responses import (
    HAS_SAMPLES,
    IS_SOUND,
    decode_samples,
    normalize_readings,
    parse_responses,
    rejected_responses,
)
from motevault.schema import HISTORY_RESPONSES, MEASURES, STATION_DAY
from motevault.scratch import materialize_with_count, materialize_with_metrics
from motevault.sources.archive import list_partitions, write_archive
from motevault.sources.tables import append_new, read_or_empty
from motevault.streaming.runner import StreamRunner

FEED_SCHEMA = (
    "sensor string, time_stamp timestamp, response_id bigint, station string, pm25_a double, "
    "pm25_b double, sample_day date"
)
_SAMPLE_KEYS = ["sensor", "time_stamp"]


def stream_archive(
    runner: StreamRunner,
    landing_path: str,
    archive_root: str,
    quarantine_path: str,
    listed_days_df: DataFrame | None = None,
    source_names: Sequence[str] = MEASURES,
) -> StreamingQuery:
    """Archive each station-day's first response with samples received after that day has ended.

    Days already in the archive at ``archive_root`` or in ``listed_days_df`` are skipped, which also
    makes reprocessing a batch idempotent. Each batch lists only the partitions for its own days.
    """

    def archive_batch(batch_df: DataFrame, _batch_id: int) -> None:
        parsed_df, invalid_count = materialize_with_count(
            parse_responses(batch_df), where=~F.expr(IS_SOUND)
        )
        if invalid_count:
            append_new(rejected_responses(parsed_df), quarantine_path, ["response_id"])
        new_df = parsed_df.filter(HAS_SAMPLES).filter(
            utc_day("received_at") > F.col("date")
        )
        if listed_days_df is not None:
            new_df = new_df.join(listed_days_df, STATION_DAY, "left_anti")
        new_df = new_df.join(
            list_partitions(batch_df.sparkSession, archive_root, new_df),
            STATION_DAY,
            "left_anti",
        )
        deduped_df = first_per_key(new_df, STATION_DAY, ["response_id"])
        write_archive(normalize_readings(deduped_df, source_names), archive_root)

    return runner.for_each_batch(
        runner.follow(landing_path, HISTORY_RESPONSES), archive_batch
    )


def stream_distinct_samples(
    runner: StreamRunner,
    landing_path: str,
    feed_path: str,
    source_names: Sequence[str] = MEASURES,
) -> StreamingQuery:
    """Append the first sample for each sensor and timestamp to the PM2.5 feed at ``feed_path``.

    The feed is partitioned by day, and a batch is deduplicated against only the days it touches.
    """

    def append_batch(batch_df: DataFrame, _batch_id: int) -> None:
        samples_df = (
            decode_samples(parse_responses(batch_df), source_names)
            .filter("time_stamp IS NOT NULL")
            .selectExpr("*", "pm2_5_atm_a AS pm25_a", "pm2_5_atm_b AS pm25_b")
        )
        deduped_df = first_per_key(
            samples_df, _SAMPLE_KEYS, ["response_id", "sample_no"]
        ).select(*_SAMPLE_KEYS, "response_id", "station", "pm25_a", "pm25_b")
        deduped_df, metrics = materialize_with_metrics(
            deduped_df.withColumn("sample_day", utc_day("time_stamp")),
            days=F.expr("concat_ws(', ', collect_set(unix_date(sample_day)))"),
        )
        if not metrics["days"]:
            return
        feed_df = read_or_empty(batch_df.sparkSession, feed_path, FEED_SCHEMA)
        existing_df = feed_df.filter(f"unix_date(sample_day) IN ({metrics['days']})")
        new_df = deduped_df.join(existing_df, _SAMPLE_KEYS, "left_anti").hint(
            "rebalance", "sample_day"
        )
        new_df.write.mode("append").partitionBy("sample_day").parquet(feed_path)

    return runner.for_each_batch(
        runner.follow(landing_path, HISTORY_RESPONSES), append_batch
    )
