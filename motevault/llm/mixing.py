"""Upsample and downsample documents so that each source gets its share of a word budget.

A source's sampling *rate* is its target divided by its size. Each of its documents is emitted
floor(rate) times, plus once more if its hash, scaled to [0, 1), is below the rate's fractional part.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motevault.llm.text import document_text, split_words
from motevault.operators.ranking import number_rows_by_range
from motevault.scratch import materialize, materialize_with_metrics, release_tables
from motevault.session import get_task_count

# Broadcast the targets table up to this size; otherwise use a salted join.
MAX_BROADCAST_BYTES = 16 << 20
_TARGET_ROW_BYTES = 64
_MAX_SALTS = 256
_DRAW_BITS = 53

# Adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightFunction:
    """Return a function that weights sources by name, using ``default`` if unlisted or null."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        weight_map = F.create_map(
            *(F.lit(item) for pair in weights.items() for item in pair)
        )
        source_weight = F.try_element_at(
            weight_map.cast("map<string, double>"), F.col("source")
        )
        return sources_df.withColumn(
            "weight", F.coalesce(source_weight, F.lit(default))
        )

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that weights sources round-robin, in code-point order with nulls last."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        numbered_df = number_rows_by_range(sources_df, [], [F.asc_nulls_last("source")])
        weight_index = ((F.col("row_no") - 1) % len(weights)).cast("int")
        return numbered_df.select(
            *sources_df.columns,
            F.get(F.lit(list(weights)), weight_index).alias("weight")
        )

    return add_weights


@dataclass(frozen=True)
class MixConfig:
    """Settings for allocating ``budget`` times the corpus word count across sources by weight.

    Each source is capped at ``max_rate`` times its own word count, and the excess is redistributed
    to the other sources by weight. ``seed`` determines which documents get an extra copy.
    """

    weigh: WeightFunction
    budget: float = 1.0
    max_rate: float = 4.0
    seed: int = 0


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return each document's ``doc_id``, ``source``, ``size`` in words and number of ``copies``.

    Each row also includes its source's ``source_size``, ``target`` and ``rate``. Null is treated
    as a regular source. Null or empty text has size 0, and a source with no words or zero weight
    has rate 0. Sampling hashes the id, or the full text if the id is null, so reruns are
    deterministic and duplicate rows get the same result. Empty input gives empty output, and other
    columns are ignored.
    """
    word_counts_df = materialize(
        _with_word_counts(documents, config.seed).drop("document")
    )
    return _with_copy_counts(word_counts_df, config).drop("draw")


def mix_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Emit each row as many times as `plan_mix` specifies, keeping its id and columns unchanged."""
    plan_df = _with_copy_counts(_with_word_counts(documents, config.seed), config)
    resampled_df = plan_df.select(
        "document", F.explode(F.array_repeat(F.lit(0), "copies"))
    )
    return resampled_df.select("document.*")


def compute_source_targets(source_sizes_df: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``target`` and ``rate`` to a materialized DataFrame of ``source`` and ``source_size``."""
    weighted_df = config.weigh(source_sizes_df).withColumn(
        "cap", F.col("source_size") * float(config.max_rate)
    )
    sources_df, totals = materialize_with_metrics(
        weighted_df, words=F.sum("source_size"), weight=F.sum("weight")
    )
    words_per_weight = _solve_words_per_weight(
        sources_df, config.budget * (totals["words"] or 0), totals["weight"]
    )
    target = F.least("cap", F.col("weight") * words_per_weight)
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    return sources_df.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def _solve_words_per_weight(
    sources_df: DataFrame, budget: float, uncapped_weight: float | None
) -> float:
    """Compute the number of words allocated per unit of weight, using water-filling.

    Redistributes the excess from capped sources until no additional source reaches its cap.
    """
    words_per_weight = 0.0
    n_capped = 0
    capped_words = 0.0
    while uncapped_weight:
        words_per_weight = (budget - capped_words) / uncapped_weight
        is_capped = F.col("cap") < F.col("weight") * words_per_weight
        prev_n_capped = n_capped
        n_capped, capped_words, uncapped_weight = sources_df.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("cap"))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped <= prev_n_capped:
            break
    return words_per_weight


def _with_word_counts(documents: DataFrame, seed: int) -> DataFrame:
    sampling_key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(document_text()))
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), sampling_key), 64 - _DRAW_BITS)
        / 2**_DRAW_BITS
    )
    return documents.select(
        F.struct("*").alias("document"),
        "doc_id",
        F.col("source").cast("string"),
        F.size(split_words(document_text())).cast("long").alias("size"),
        uniform_draw.alias("draw"),
    )


def _with_copy_counts(word_counts_df: DataFrame, config: MixConfig) -> DataFrame:
    source_sizes_df = materialize(
        word_counts_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    row_bytes = F.coalesce(F.octet_length("source"), F.lit(0)) + _TARGET_ROW_BYTES
    targets_df, metrics = materialize_with_metrics(
        compute_source_targets(source_sizes_df, config), bytes=F.sum(row_bytes)
    )
    release_tables(source_sizes_df)

    targets_df = targets_df.withColumnRenamed("source", "target_source")
    join_condition = F.col("source").eqNullSafe(F.col("target_source"))
    if (metrics["bytes"] or 0) <= MAX_BROADCAST_BYTES:
        joined_df = word_counts_df.join(F.broadcast(targets_df), join_condition)
    else:
        n_salts = min(get_task_count(word_counts_df.sparkSession), _MAX_SALTS)
        salted_df = targets_df.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
        )
        joined_df = word_counts_df.join(
            salted_df,
            join_condition & (F.floor(F.col("draw") * n_salts) == F.col("salt")),
        )

    extra_copy = (F.col("draw") < F.col("rate") % 1).cast("int")
    copies = F.floor("rate").cast("int") + extra_copy
    return joined_df.withColumn("copies", copies).drop("target_source", "salt")
