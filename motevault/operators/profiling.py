"""Data profiling, sketches and sampling for the readings dataset."""

from collections.abc import Mapping
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motevault.functions.measures import (
    Range,
    unpivot_measures_sql,
    slot_limits_sql,
    slot_name_sql,
)
from motevault.operators.ranking import top_n_per_key
from motevault.schema import MEASURES, READING_KEYS
from motevault.scratch import materialize

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# A KLL sketch of this size has a rank error of about 0.1%.
_QUANTILE_SKETCH_SIZE = 2048
# A HyperLogLog (HLL) sketch with 2**14 registers takes 8 kB and has a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14


def profile_measures(readings: DataFrame, limits: Mapping[str, Range]) -> DataFrame:
    """Compute null and out-of-range counts, min, max and valid mean per station and measure."""
    lower_bound, upper_bound = slot_limits_sql(limits)
    return (
        readings.selectExpr("station", unpivot_measures_sql())
        .withColumn(
            "valid", F.expr(f"value >= {lower_bound} AND value <= {upper_bound}")
        )
        .groupBy("station", "slot")
        .agg(
            F.expr("count(value) AS value_count"),
            F.expr("count(*) - count(value) AS null_count"),
            F.expr("count_if(NOT valid) AS invalid_count"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            F.expr("avg(if(valid, value, NULL)) AS valid_mean"),
        )
        .selectExpr(
            "station", f"{slot_name_sql()} AS variable_name", "* EXCEPT (station, slot)"
        )
    )


def estimate_daily_quantiles(readings: DataFrame) -> DataFrame:
    """Compute network-wide approximate quantiles and exact min and max per date and measure.

    Each task emits one small KLL sketch per date and measure, so no raw values are shuffled. The
    sketch tracks its count, min and max exactly.
    """
    sketch_exprs = [
        f"kll_sketch_agg_double({name}, {_QUANTILE_SKETCH_SIZE})" for name in MEASURES
    ]
    ranks = {"min_value": 0.0, "max_value": 1.0, **QUANTILES}
    ranks_sql = ", ".join(f"{rank}D" for rank in ranks.values())
    return (
        readings.groupBy("date")
        .agg(F.expr(f"array({', '.join(sketch_exprs)}) AS sketches"))
        .selectExpr("date", "posexplode(sketches) AS (slot, sketch)")
        .withColumn("value_count", F.expr("kll_sketch_get_n_double(sketch)"))
        .filter("value_count > 0")
        .withColumn(
            "found",
            F.expr(f"kll_sketch_get_quantile_double(sketch, array({ranks_sql}))"),
        )
        .selectExpr(
            "date",
            f"{slot_name_sql()} AS variable_name",
            "value_count",
            *(f"found[{index}] AS {name}" for index, name in enumerate(ranks)),
        )
    )


def build_daily_sample_sketches(readings: DataFrame) -> DataFrame:
    """Return each date's ``row_count`` and an HLL ``sketch`` of its (sensor, timestamp) pairs."""
    sample_key_sql = "if(time_stamp IS NULL, NULL, xxhash64(sensor, time_stamp))"
    return readings.groupBy("date").agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"hll_sketch_agg({sample_key_sql}, {_DISTINCT_SKETCH_BITS}) AS sketch"),
    )


def estimate_samples_between(sketches: DataFrame, start: date, end: date) -> DataFrame:
    """Estimate the distinct ``samples`` from ``start`` to ``end`` inclusive, as a single row."""
    return sketches.filter(F.col("date").between(start, end)).selectExpr(
        "hll_sketch_estimate(hll_union_agg(sketch)) AS samples"
    )


def estimate_distinct_samples(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing seven-day and cumulative distinct sample counts.

    The unpartitioned windows process only one small row per day, regardless of archive size.
    """
    date_window = Window.orderBy(F.unix_date("date"))
    windows = {
        "week_samples": date_window.rangeBetween(-6, 0),
        "total_samples": date_window,
    }
    return sketches.select(
        "date",
        "row_count",
        F.hll_sketch_estimate("sketch").alias("day_samples"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window)).alias(name)
            for name, window in windows.items()
        ),
    )


def find_frequent_values(readings: DataFrame, min_percent: int = 1) -> DataFrame:
    """Find values that make up at least ``min_percent`` percent of a measure, with exact counts.

    Sensors report few decimals, so partial aggregation leaves few rows to shuffle.
    """
    counts = materialize(
        readings.selectExpr(unpivot_measures_sql())
        .filter("value IS NOT NULL")
        .groupBy("slot", "value")
        .count()
    )
    totals = counts.groupBy("slot").agg(F.expr("sum(count) AS value_count"))
    return (
        # Safe to broadcast: the totals have at most one row per measure.
        counts.join(F.broadcast(totals), "slot")
        .filter(f"100 * count >= {min_percent} * value_count")
        .selectExpr(
            f"{slot_name_sql()} AS variable_name",
            "value AS frequent_value",
            "count AS estimated_count",
            "value_count",
        )
    )


def sample_per_station(
    readings: DataFrame, size: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a uniform sample of ``size`` rows per station, with a sampling weight for each row.

    Selects the rows with the lowest hashes, and each task shuffles only its local lowest. The hash
    includes the row's position in its file, so duplicates are sampled independently and the result
    is stable across partitioning and retries. Inputs not backed by files fall back to row order.
    """
    columns = [*READING_KEYS, "pm2_5_atm_a", "pm2_5_atm_b"]
    row_hash = F.xxhash64(
        F.lit(seed), *columns, *_row_position_columns(readings)
    ).alias("lot")
    weights = readings.groupBy("station").agg(
        F.expr(f"greatest(count(*) / {size}, 1) AS weight")
    )
    return (
        top_n_per_key(readings.select(*columns, row_hash), ["station"], ["lot"], size)
        .join(weights, "station")
        .selectExpr(
            *READING_KEYS, "pm2_5_atm_a AS pm25_a", "pm2_5_atm_b AS pm25_b", "weight"
        )
    )


def _row_position_columns(df: DataFrame) -> list[Column]:
    try:
        file_metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return [F.monotonically_increasing_id()]
    return [file_metadata["file_name"], file_metadata["row_index"]]
