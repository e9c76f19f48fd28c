import random
import re
from itertools import combinations

import pytest
import xxhash

from motevault.llm import queries
from motevault.llm.simhash import (
    choose_parity_bits,
    find_similar_fingerprints,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm import corpus
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, prose
from tests.support import (
    assert_same_rows,
    make_df,
    collect_rows,
    measure_shuffle_writes,
)


def compute_expected_fingerprint(text: str | None) -> int:
    words = corpus.words(corpus.ascii_lower(text or ""))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), seed=42)
        for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_fingerprints_and_groups_match_brute_force(spark, tmp_path):
    original = prose(1, 1500)
    near_duplicates = [f"{original} {prose(2, length)}" for length in range(1, 25)]
    tied_bits_text = "one two three four"
    long_text = prose(3, 30_000)
    case_variants = [original, original.upper(), "é b c", "É b c"]
    texts = [
        *EDGE_CASE_TEXTS,
        tied_bits_text,
        long_text,
        *near_duplicates,
        *case_variants,
    ]
    fingerprints = [compute_expected_fingerprint(text) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b) for a, b in pairs if distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)

    result = queries.simhash_dedup(
        spark, corpus.write_table(tmp_path, corpus.make_document_rows(texts))
    )
    actual = corpus.collect_sorted_by_id(result)
    assert [row.fingerprint for row in actual] == [
        f"{value:016x}" for value in fingerprints
    ]
    assert [row.component_id for row in actual] == corpus.smallest_reachable(
        len(texts), edges
    )


@pytest.mark.parametrize(
    ("max_distance", "parity_bits"), [(0, 5), (2, 3), (2, 5), (2, 6), (3, 5)]
)
def test_finds_each_pair_within_hamming_distance_exactly_once(
    spark, max_distance, parity_bits
):
    rng = random.Random(2)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    unsigned = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), num_flips))
        for centre in centres
        for num_flips in [0, *[1, 2, 3] * 15]
    }
    fingerprints = sorted(
        value - 2**63 for value in unsigned | {1 | 1 << 31, 1 << 63 | 1 << 62}
    )
    nodes = make_df(spark, [{"node": value} for value in fingerprints], "node long")
    expected = [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    ]
    assert (
        sorted(
            collect_rows(find_similar_fingerprints(nodes, max_distance, parity_bits))
        )
        == expected
    )


@pytest.mark.parametrize(
    ("max_distance", "parity_bits"), [(1, 5), (2, 5), (2, 6), (4, 4)]
)
def test_dense_cluster_with_folded_bit_collisions_yields_each_pair_once(
    spark, max_distance, parity_bits
):
    bits = [0, 1, 7, 30, 31, 32, 61, 62, 63]
    subsets = (
        subset for size in range(len(bits) + 1) for subset in combinations(bits, size)
    )
    fingerprints = sorted(sum(1 << bit for bit in subset) - 2**63 for subset in subsets)
    nodes = make_df(spark, [{"node": value} for value in fingerprints], "node long")
    expected = [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    ]
    assert (
        sorted(
            collect_rows(find_similar_fingerprints(nodes, max_distance, parity_bits))
        )
        == expected
    )


@pytest.mark.parametrize(("parity_bits", "copies"), [(5, 16), (6, 32)])
def test_shuffle_fan_out_per_fingerprint_is_bounded(spark, parity_bits, copies):
    nodes = spark.range(1000).selectExpr("xxhash64(id) AS node")
    assert (
        1000
        < max(measure_shuffle_writes(find_similar_fingerprints(nodes, 2, parity_bits)))
        <= 1000 * copies
    )


def test_shuffle_partitions_scale_with_fingerprint_count(spark):
    nodes = spark.range(10).selectExpr("xxhash64(id) AS node")
    plan = corpus.get_physical_plan(find_similar_fingerprints(nodes, 2, count=10**8))
    assert int(re.search(r"hashpartitioning\(anchor#\w+, (\d+)\)", plan)[1]) > 5000


def test_grouping_preserves_rows_with_null_or_duplicate_ids_or_missing_text(spark):
    inputs = [
        (None, None),
        (4, ""),
        (5, " "),
        (7, prose(1)),
        (7, prose(1)),
        (None, prose(2)),
    ]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in inputs]
    assert_same_rows(
        collect_rows(
            find_near_duplicate_groups(make_df(spark, rows, DOCUMENTS_SCHEMA)),
            "doc_id",
            "component_id",
        ),
        [(None, 4), (4, 4), (5, 4), (7, 7), (7, 7), (None, None)],
    )


def test_parity_bits_increase_with_node_count_to_limit_bucket_size():
    assert [
        choose_parity_bits(num_nodes, 2) for num_nodes in (0, 10**9, 10**11, 10**13)
    ] == [5, 5, 6, 6]


def test_deduplication_keeps_one_row_per_group_without_post_join_shuffle(
    spark, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [
        {"doc_id": doc_id, "text": prose(seed), "source": source}
        for doc_id, seed, source in [
            (None, 1, "a"),
            (7, 1, "a"),
            (3, 1, "b"),
            (3, 1, "a"),
            (3, 1, "a"),
            (3, 2, "a"),
            (None, 3, "a"),
            (None, 3, "a"),
        ]
    ]
    deduplicated_df = drop_near_duplicates(
        make_df(spark, rows, DOCUMENTS_SCHEMA).repartition(3)
    )
    expected = [(prose(1), 3, "a"), (prose(2), 3, "a"), (prose(3), None, "a")]
    assert sorted(collect_rows(deduplicated_df, "text", "doc_id", "source")) == sorted(
        expected
    )
    assert (
        "Exchange" not in corpus.get_physical_plan(deduplicated_df).partition("Join")[0]
    )
