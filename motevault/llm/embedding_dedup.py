"""Find near-duplicate vectors using random-hyperplane LSH and exact cosine similarity.

Each hash table buckets a vector by the signs of its projections onto random hyperplanes (Charikar,
"Similarity Estimation Techniques from Rounding Algorithms", 2002). The sign bits form the vector's
*sketch*, and only the sketch is replicated to every table. The full vector is shuffled to a bucket
only if that bucket has a similar sketch that it did not collide with in an earlier table. These
candidates are compared in one matrix multiplication. Oversized buckets are instead split into
blocks, and each block pair is compared separately, so no task holds much more than two blocks.

Matching pairs (links) are never shuffled. Each task emits per-vector link counts and a spanning
forest for computing connected components. Exact duplicates are merged up front. In an oversized
bucket, all vectors within half the maximum angle of the centroid are guaranteed to match. They form
a *clique* whose links are counted without pairwise comparison, so even a very large group of
near-duplicates takes linear time.
"""

from dataclasses import dataclass
from functools import reduce
from math import acos, ceil, cos, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motevault.llm.batches import from_bytes, to_bytes
from motevault.llm.components import assign_component_ids, find_local_components
from motevault.llm.text import let, total
from motevault.operators.ranking import first_per_key
from motevault.scratch import (
    materialize,
    materialize_with_count,
    materialize_step,
    release_tables,
)
from motevault.sources.tables import empty_table

# Comparing a vector with this many others costs about as much as shuffling it to their bucket.
_BUCKET_ROWS = 512
_MIN_BITS = 8
_MIN_SKETCH_WORDS = 4
_WORD_BITS = 64
# Fraction of the false-negative budget allocated to sketch filtering; the hash tables get the rest.
_SKETCH_MISS_RATE = 0.001
# Prevents floating-point error from adding a vector to a clique.
_COSINE_MARGIN = 1e-9
_LINKS_SCHEMA = pa.schema(
    [("node", pa.int64()), ("other", pa.int64()), ("links", pa.int64())]
)


@dataclass(frozen=True)
class SignHash:
    """LSH with ``tables`` independent sets of ``bits`` hyperplanes, generated from ``seed``.

    A sketch has ``words`` * 64 sign bits: the hash table bits, then bits from extra hyperplanes.
    Two sketches are close if their Hamming distance is at most ``max_differing``.
    """

    tables: int
    bits: int
    words: int
    max_differing: int
    seed: int = 0

    @classmethod
    def for_recall(
        cls, recall: float, min_cosine: float, num_vectors: int
    ) -> "SignHash":
        """Choose enough bits for small buckets and enough tables for ``recall`` at the threshold."""
        bits = max(_MIN_BITS, ceil(log2(max(num_vectors, 1) / _BUCKET_ROWS)))
        bit_flip_prob = acos(min_cosine) / pi
        table_miss_prob = 1 - (1 - bit_flip_prob) ** bits
        sketch_miss_prob = (1 - recall) * _SKETCH_MISS_RATE
        tables = (
            ceil(log(1 - recall - sketch_miss_prob, table_miss_prob))
            if table_miss_prob
            else 1
        )
        words = max(_MIN_SKETCH_WORDS, ceil(tables * bits / _WORD_BITS))
        max_differing = _binomial_bound(
            words * _WORD_BITS, bit_flip_prob, sketch_miss_prob
        )
        return cls(tables, bits, words, max_differing)

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Return the sign bits of each row of ``vectors``, packed into bytes."""
        shape = (vectors.shape[1], self.words * _WORD_BITS)
        sign_bits = (
            vectors @ np.random.RandomState(self.seed).standard_normal(shape) > 0
        )
        return np.packbits(sign_bits, axis=1)

    def buckets(self, sketches: np.ndarray) -> np.ndarray:
        """Return each sketch's bucket in every hash table."""
        sign_bits = np.unpackbits(sketches, axis=1, count=self.tables * self.bits)
        return sign_bits.reshape(-1, self.tables, self.bits) @ (
            1 << np.arange(self.bits)
        )

    def close(self, sketches: np.ndarray) -> np.ndarray:
        """Return a pairwise mask of the sketches within Hamming distance ``max_differing``."""
        distances = np.zeros((len(sketches), len(sketches)), np.int32)
        for word in sketches.view(np.uint64).T.copy():
            distances += np.bitwise_count(word[:, None] ^ word)
        return distances <= self.max_differing


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    recall: float = 0.999,
    block_rows: int = 1024,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each row.

    Two rows are linked if the cosine similarity of their ``embedding`` values, in double precision,
    is at least ``min_cosine``. A pair exactly at the threshold is found with probability
    ``recall``, more similar pairs with higher probability, and identical vectors always. Each
    connected component is identified by its smallest id, and the rows with that id are kept.

    Null, empty and zero vectors, and vectors with a null or non-finite element, have no links.
    Vectors of different lengths are never linked. Duplicate rows link to each other. A null id is
    never used as a component id and is never kept. Empty input returns no rows; other columns are
    ignored.
    """
    hashed_df = embeddings.select(
        "vec_id", "embedding", _hash_vector(F.col("embedding")).alias("digest")
    )
    distinct, distinct_count = materialize_with_count(
        hashed_df.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.first("embedding").alias("embedding"),
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    hashing = SignHash.for_recall(recall, min_cosine, distinct_count)
    search_args = (distinct, hashing, min_cosine, block_rows)
    links_df = materialize_step(embeddings.sparkSession, _find_links, *search_args)

    link_counts_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    nodes_df = distinct.join(link_counts_df, "node", "left").selectExpr(
        "node", "digest", "first_id", "copies - 1 + coalesce(links, 0) AS n_links"
    )
    components_df = assign_component_ids(nodes_df, links_df.filter("node != other"))
    release_tables(distinct, links_df)
    return (
        hashed_df.join(components_df, "digest", "left")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", F.expr("coalesce(vec_id = component_id, false)"))
    )


def _hash_vector(vector: Column) -> Column:
    """Return a 128-bit hash of a finite, nonzero vector, or null for any other vector."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    is_nonzero = F.exists(vector, lambda x: x != 0)
    return F.when(
        is_finite & is_nonzero,
        F.struct(F.xxhash64(vector), F.xxhash64(F.lit(1), vector)),
    )


def _find_links(
    distinct: DataFrame, hashing: SignHash, min_cosine: float, block_rows: int
) -> DataFrame:
    """Return edges from ``node`` to ``other``, each with a partial ``links`` count for the node."""

    def filter_candidates(bucket: pa.Table) -> pa.Table:
        return _filter_bucket_candidates(bucket, hashing)

    def compare(cell: pa.Table) -> pa.Table:
        return _compare_cell(cell, hashing, min_cosine)

    schema = "node long, other long, links long"
    vectors_df = distinct.select("node", "copies", "embedding")
    bucketed_df = _bucket_sketches(vectors_df, hashing)
    bucket_sizes_df = bucketed_df.groupBy("bucket").count()
    oversized_buckets_df, num_oversized = materialize_with_count(
        bucket_sizes_df.filter(F.col("count") > block_rows)
    )
    cliques_df = empty_table(distinct.sparkSession, schema)
    if num_oversized:
        cliques_df = _find_cliques(
            bucketed_df.join(oversized_buckets_df, "bucket"), vectors_df, min_cosine
        )

    with_clique_df = bucketed_df.join(
        cliques_df.selectExpr("node", "other AS clique"), "node", "left"
    )
    regular_rows_df = with_clique_df.join(oversized_buckets_df, "bucket", "left_anti")
    candidates_df = regular_rows_df.groupBy("bucket").applyInArrow(
        filter_candidates, regular_rows_df.schema
    )
    cells_df = candidates_df.withColumns({"block": F.lit(0), "partner": F.lit(0)})
    if num_oversized:
        oversized_rows_df = with_clique_df.join(
            oversized_buckets_df, "bucket", "left_semi"
        )
        cells_df = cells_df.unionByName(
            _assign_block_pairs(oversized_rows_df, block_rows)
        )

    cell_keys = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    cells_df = cells_df.withColumns(
        cell_keys | {"clique": F.coalesce("clique", "node")}
    ).drop("partner")
    # Repartition explicitly, or Spark would leave cells already partitioned by bucket in one task.
    repartitioned_df = cells_df.join(vectors_df, "node").repartition(
        "bucket", *cell_keys
    )
    return (
        repartitioned_df.groupBy("bucket", *cell_keys)
        .applyInArrow(compare, schema)
        .unionByName(cliques_df)
    )


def _bucket_sketches(vectors_df: DataFrame, hashing: SignHash) -> DataFrame:
    """Return one row per ``node`` and hash table, with the node's ``sketch`` and ``bucket``."""

    @F.arrow_udf("struct<sketch binary, signs array<long>>")
    def hash_embeddings(embeddings: pa.Array) -> pa.Array:
        lengths = embeddings.value_lengths().to_numpy()
        sketches = np.empty((len(embeddings), hashing.words), np.uint64).view(np.uint8)
        for length in np.unique(lengths):
            length_mask = lengths == length
            sketches[length_mask] = hashing.sketches(
                _normalize_vectors(embeddings.filter(length_mask))
            )
        offsets = np.arange(len(sketches) + 1) * sketches.shape[1]
        packed = from_bytes(sketches.ravel(), offsets, pa.large_binary()).cast(
            pa.binary()
        )
        signs = pa.array(list(hashing.buckets(sketches)), pa.list_(pa.int64()))
        return pa.StructArray.from_arrays([packed, signs], ["sketch", "signs"])

    length = F.size("embedding").alias("length")
    return (
        materialize(
            vectors_df.select(
                "node", length, hash_embeddings("embedding").alias("hashed")
            )
        )
        .selectExpr(
            "node",
            "length",
            "hashed.sketch",
            "posexplode(hashed.signs) AS (table, signs)",
        )
        .selectExpr("node", "sketch", "struct(table, signs, length) AS bucket")
    )


def _filter_bucket_candidates(bucket: pa.Table, hashing: SignHash) -> pa.Table:
    """Keep rows whose sketch is close to one it did not collide with in an earlier hash table."""
    sketches = _to_sketch_matrix(bucket)
    pairs = np.stack(np.nonzero(np.triu(hashing.close(sketches), 1)))
    for earlier_buckets in hashing.buckets(sketches).T[
        : bucket["bucket"][0].as_py()["table"]
    ]:
        pairs = pairs[:, earlier_buckets[pairs[0]] != earlier_buckets[pairs[1]]]
    return bucket.take(np.unique(pairs))


def _find_cliques(
    oversized_rows_df: DataFrame, vectors_df: DataFrame, min_cosine: float
) -> DataFrame:
    """Materialize the links among vectors near the centroid of their largest bucket."""
    normalized_df = materialize(
        first_per_key(
            oversized_rows_df.drop("sketch"), ["node"], [F.desc("count"), "bucket"]
        )
        .join(vectors_df, "node")
        .select(
            "node",
            "copies",
            "bucket",
            _normalize_vector_column(F.col("embedding")).alias("direction"),
        )
    )
    centroids_df = materialize(
        normalized_df.selectExpr("bucket", "posexplode(direction) AS (axis, part)")
        .groupBy("bucket", "axis")
        .agg(F.expr("sum(part) AS part"))
        .groupBy("bucket")
        .agg(F.expr("sort_array(collect_list(struct(axis, part))).part AS centre"))
        .withColumn("centre", _normalize_vector_column(F.col("centre")))
    )
    cosine = total(F.zip_with("direction", "centre", lambda x, y: x * y))
    is_near = cosine > cos(acos(min_cosine) / 2) + _COSINE_MARGIN
    members_df = materialize(
        normalized_df.join(centroids_df, "bucket")
        .filter(is_near)
        .drop("direction", "centre")
    )
    cliques_df = materialize(
        members_df.groupBy("bucket").agg(
            F.expr("min(node) AS other"), F.expr("sum(copies) AS size")
        )
    )
    links_df = members_df.join(cliques_df, "bucket").selectExpr(
        "node", "other", "size - copies AS links"
    )
    return materialize(links_df)


def _normalize_vector_column(vector: Column) -> Column:
    """L2-normalize an array column like `_normalize_vectors`. A zero vector yields nulls."""

    def divide(values: Column, divisor: Column) -> Column:
        return let(
            divisor, lambda d: F.transform(values, lambda value: F.try_divide(value, d))
        )

    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    return let(
        divide(vector, max_abs),
        lambda scaled: divide(
            scaled, F.sqrt(total(F.transform(scaled, lambda x: x * x)))
        ),
    )


def _assign_block_pairs(bucketed_df: DataFrame, block_rows: int) -> DataFrame:
    """Assign each row a ``block`` and replicate it for every ``partner`` block to compare with.

    Blocks of a bucket's largest clique have negative ids and are not compared with each other.
    """
    block_counts_df = materialize(
        bucketed_df.groupBy("bucket", "clique")
        .count()
        .groupBy("bucket")
        .agg(
            F.expr("sum(count) AS rows"),
            F.expr("max(if(clique IS NULL, NULL, struct(count, clique))) AS largest"),
        )
        .selectExpr(
            "bucket",
            "largest.clique AS largest_clique",
            f"ceil(zeroifnull(largest.count) / {block_rows}) AS clique_blocks",
            f"ceil((rows - zeroifnull(largest.count)) / {block_rows}) AS blocks",
        )
    )
    in_largest_clique = "clique = largest_clique"
    node_hash = "xxhash64(node)"
    block_expr = f"if({in_largest_clique}, -1 - pmod({node_hash}, clique_blocks), pmod({node_hash}, blocks))"
    partners_expr = f"sequence(if({in_largest_clique}, 0, -clique_blocks), blocks - 1)"
    return (
        bucketed_df.join(block_counts_df, "bucket")
        .filter("blocks > 0")
        .selectExpr(
            *bucketed_df.columns,
            f"{block_expr} AS block",
            f"explode({partners_expr}) AS partner",
        )
    )


def _compare_cell(cell: pa.Table, hashing: SignHash, min_cosine: float) -> pa.Table:
    """Compare one block pair, skipping links already counted in a clique or earlier hash table."""
    bucket, low, high = (cell[name][0].as_py() for name in ("bucket", "low", "high"))
    nodes, copies, clique, block = (
        cell[name].to_numpy() for name in ("node", "copies", "clique", "block")
    )
    unit_vectors = _normalize_vectors(cell["embedding"].combine_chunks())
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)

    is_linked = unit_vectors[left] @ unit_vectors[right].T >= min_cosine
    if low == high:
        is_linked = np.triu(is_linked, 1)
    if not is_linked.any():
        return _LINKS_SCHEMA.empty_table()
    for group_ids in (
        clique,
        *hashing.buckets(_to_sketch_matrix(cell)).T[: bucket["table"]],
    ):
        is_linked &= group_ids[left, None] != group_ids[right]

    rows, columns = np.nonzero(is_linked)
    pairs = np.stack([left[rows], right[columns]])
    link_counts = np.bincount(
        pairs.ravel(), copies[pairs[::-1].ravel()], len(nodes)
    ).astype(np.int64)
    roots = np.arange(len(nodes))
    leaves, leaf_roots = find_local_components(pairs)
    roots[leaves] = leaf_roots
    return pa.table([nodes, nodes[roots], link_counts], schema=_LINKS_SCHEMA).filter(
        link_counts > 0
    )


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize equal-length vectors into matrix rows, scaling first to avoid overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _to_sketch_matrix(table: pa.Table) -> np.ndarray:
    return to_bytes(table["sketch"].combine_chunks())[0].reshape(len(table), -1)


def _binomial_bound(trials: int, success_prob: float, tail_prob: float) -> int:
    """Return the smallest success count exceeded with probability at most ``tail_prob``."""
    pmf = reduce(np.convolve, [[1 - success_prob, success_prob]] * trials)
    return int(np.count_nonzero(np.cumsum(pmf[::-1]) > tail_prob)) - 1
