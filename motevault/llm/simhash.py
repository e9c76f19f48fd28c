"""Detect near-duplicate texts with SimHash fingerprints and a covering-code similarity join.

The codewords of a Hamming code serve as join keys, called *anchors*. Every bit string is within one
bit of exactly one anchor (Afrati et al., "Fuzzy Joins Using MapReduce", 2012). Each fingerprint is
replicated to all anchors within that radius plus half the maximum distance, so a matching pair
always shares the anchor nearest to its midpoint. Every pair is found exactly once.

The 64 bits are first XOR-folded to the code length, which never increases Hamming distance. The
code length trades replication against comparisons. At distance 2, five parity bits give 2**26
anchors and at most 16 replicas per fingerprint; six give 2**57 anchors, each with at most 4,034
fingerprints, and 32 replicas. Both find the same pairs, and the cheaper one is chosen based on the
fingerprint count. Identical fingerprints are deduplicated first and add no join cost.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations
from math import ceil, comb
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from motevault.llm.batches import group_offsets, flatten
from motevault.llm.components import assign_component_ids
from motevault.llm.text import (
    ascii_lower,
    document_key,
    document_text,
    let,
    shingles,
    split_words,
)
from motevault.operators.ranking import first_per_key
from motevault.scratch import materialize, materialize_with_count, release_tables
from motevault.session import get_task_count

_BITS = 64
_COVERING_RADIUS = 1
_PARITY_BITS = (5, 6)
# Approximate cost of shuffling and sorting one replica, measured in pairwise comparisons.
_COMPARISONS_PER_COPY = 150
# Sorting this many replicas takes about 15 MB per task.
_COPIES_PER_TASK = 250_000


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each document's ``key`` and ``fingerprint`` (bitwise majority of its shingle hashes).

    ASCII letters are lowercased, and shingles are weighted by frequency. The hash is XXH64 with
    seed 42. A text with no words has fingerprint zero.
    """
    hashes = let(
        split_words(ascii_lower(document_text())),
        lambda words: F.transform(
            shingles(words, shingle_words), lambda x: F.xxhash64(x)
        ),
    )
    hashed = documents.select(document_key().alias("key"), hashes.alias("hashes"))
    return hashed.mapInArrow(
        _fingerprint_batches,
        StructType([hashed.schema["key"]]).add("fingerprint", "long"),
    )


def choose_parity_bits(n_nodes: int, max_distance: int) -> int:
    """Choose the parity bit count that minimizes join cost for ``n_nodes`` unique fingerprints."""

    def estimate_cost(parity_bits: int) -> float:
        length = 2**parity_bits - 1
        n_replicas = _replication_factor(parity_bits, max_distance)
        nodes_per_anchor = n_nodes * n_replicas / 2 ** (length - parity_bits)
        return n_replicas * (_COMPARISONS_PER_COPY + nodes_per_anchor / 2)

    return min(_PARITY_BITS, key=estimate_cost)


def find_similar_fingerprints(
    nodes: DataFrame, max_distance: int, parity_bits: int = 5, count: int = 0
) -> DataFrame:
    """Return all pairs ``node`` < ``other`` within ``max_distance``, given distinct fingerprints.

    Pass the fingerprint ``count`` to add partitions when the session default would be too few.
    """
    spark = nodes.sparkSession
    length = 2**parity_bits - 1
    n_replicas = count * _replication_factor(parity_bits, max_distance)
    n_partitions = max(get_task_count(spark), ceil(n_replicas / _COPIES_PER_TASK))
    # Broadcast the lookup table; its size depends only on the code and the distance.
    syndrome_table = F.broadcast(
        _build_syndrome_table(spark, length, _search_radius(max_distance))
    )
    replicas = (
        # Repartition first, since even a small input file fans out into many replicas.
        nodes.select("node")
        .repartition(n_partitions, "node")
        .withColumn("word", _xor_fold(F.col("node"), length))
        .withColumn("syndrome", _syndrome(F.col("word"), parity_bits))
        .join(syndrome_table, "syndrome")
        .selectExpr("word ^ flips AS anchor", "node AS other")
        .repartition(n_partitions, "anchor")
    )
    anchor_window = Window.partitionBy("anchor").orderBy("other")
    smaller = F.collect_list("other").over(
        anchor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    midpoint = _hamming_midpoint(
        _xor_fold(F.col("node"), length),
        _xor_fold(F.col("other"), length),
        max_distance,
    )
    return (
        replicas.withColumn("smaller", smaller)
        .select("anchor", F.explode("smaller").alias("node"), "other")
        .filter(f"bit_count(node ^ other) <= {max_distance}")
        # A pair can share several anchors. Deduplicate by keeping the one nearest its midpoint.
        .filter(F.bit_count(midpoint.bitwiseXOR(F.col("anchor"))) <= _COVERING_RADIUS)
        .select("node", "other")
    )


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. The
    component id is its smallest document id, and is null only if all of its ids are null. Null and
    empty texts have fingerprint zero and are matched normally. A tie in the majority vote leaves
    the bit unset. Each input row produces one output row, regardless of text length or duplicate
    ids; empty input produces empty output. Other columns are ignored.
    """
    fingerprints = _members(documents, shingle_words)
    groups = _cluster_fingerprints(fingerprints, F.col("key.doc_id"), max_distance)
    return fingerprints.join(groups, "node").select(
        "key.doc_id", F.col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`, with columns unchanged.

    Keeps the row with the smallest id, nulls last. Ties are broken by row content.
    """
    sort_key = F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")
    groups = _cluster_fingerprints(
        _members(documents, shingle_words), sort_key, max_distance
    )
    canonical_keys = groups.filter("first_id = component_id").select("component_id.key")
    # Match the join key's type exactly so that the join and the ranking share one shuffle.
    key = document_key().cast(canonical_keys.schema["key"].dataType)
    keyed = documents.select(F.struct("*").alias("document"), key.alias("key"))
    tiebreaker = F.to_json(F.col("document").dropFields("text"))
    return first_per_key(
        keyed.join(canonical_keys, "key"), ["key"], [tiebreaker]
    ).select("document.*")


def _members(documents: DataFrame, shingle_words: int) -> DataFrame:
    return materialize(
        compute_fingerprints(documents, shingle_words).toDF("key", "node")
    )


def _cluster_fingerprints(
    fingerprints: DataFrame, id_col: Column, max_distance: int
) -> DataFrame:
    nodes, count = materialize_with_count(
        fingerprints.groupBy("node").agg(F.min(id_col).alias("first_id"))
    )
    edges = find_similar_fingerprints(
        nodes, max_distance, choose_parity_bits(count, max_distance), count
    )
    groups = assign_component_ids(nodes, edges)
    release_tables(nodes)
    return groups


def _fingerprint_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            {"key": batch["key"], "fingerprint": _majority_bits(batch["hashes"])}
        )


def _majority_bits(hash_lists: pa.Array) -> pa.Array:
    values, sizes = flatten(hash_lists)
    hashes, non_empty = values.to_numpy(), sizes > 0
    starts = group_offsets(sizes)[:-1][non_empty]
    thresholds = sizes[non_empty] // 2
    result = np.zeros(len(sizes), np.int64)
    # Count two bit positions per sum, using the low and high halves of an int64.
    for bit in range(_BITS // 2):
        bit_counts = np.add.reduceat((hashes >> bit) & (1 << 32 | 1), starts)
        low = (bit_counts & 0xFFFFFFFF) > thresholds
        high = (bit_counts >> 32) > thresholds
        result[non_empty] |= (low | high.astype(np.int64) << 32) << bit
    return pa.array(result)


def _search_radius(max_distance: int) -> int:
    return _COVERING_RADIUS + ceil(max_distance / 2)


def _replication_factor(parity_bits: int, max_distance: int) -> float:
    """Return the average number of anchors that a fingerprint is replicated to."""
    ball_volume = sum(
        comb(2**parity_bits - 1, n) for n in range(_search_radius(max_distance) + 1)
    )
    return ball_volume / 2**parity_bits


def _hamming_midpoint(word: Column, other: Column, max_distance: int) -> Column:
    """Flip up to ``max_distance // 2`` bits of ``word`` to match ``other``, lowest bits first."""
    diff_bits = word.bitwiseXOR(other)
    for _ in range(max_distance // 2):
        diff_bits = diff_bits.bitwiseAND(diff_bits - 1)
    return other.bitwiseXOR(diff_bits)


def _xor_fold(bits: Column, length: int) -> Column:
    parts = (F.shiftrightunsigned(bits, start) for start in range(0, _BITS, length))
    return reduce(lambda left, right: left.bitwiseXOR(right), parts).bitwiseAND(
        2**length - 1
    )


def _syndrome(word: Column, parity_bits: int) -> Column:
    """Return the XOR of the 1-based positions of the set bits, which is zero for an anchor."""

    def parity(check_bit: int) -> Column:
        mask = sum(
            1 << (pos - 1) for pos in range(1, 2**parity_bits) if pos >> check_bit & 1
        )
        return F.bit_count(word.bitwiseAND(mask)) % 2

    return sum(parity(check_bit) * 2**check_bit for check_bit in range(parity_bits))


def _build_syndrome_table(spark: SparkSession, length: int, radius: int) -> DataFrame:
    """Build a lookup of all ``flips`` masks of up to ``radius`` bits, keyed by ``syndrome``."""
    patterns = [
        pattern
        for n in range(radius + 1)
        for pattern in combinations(range(1, length + 1), n)
    ]
    syndromes = pa.array([reduce(xor, pattern, 0) for pattern in patterns], pa.int32())
    masks = pa.array(
        [sum(1 << (pos - 1) for pos in pattern) for pattern in patterns], pa.int64()
    )
    return spark.createDataFrame(pa.table({"syndrome": syndromes, "flips": masks}))
