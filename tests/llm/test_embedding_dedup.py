import numpy as np
import pyarrow as pa
import pytest

from motevault.llm import queries
from motevault.llm.embedding_dedup import SignHash, find_near_duplicate_vectors
from tests.llm import corpus
from tests.support import assert_same_rows, make_df, collect_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("block_rows", [16, 1024])
def test_link_counts_and_components_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(1)
    unrelated = rng.normal(size=(120, 32))
    cluster = unrelated[0] + rng.normal(0, rng.uniform(0.05, 0.25, (80, 1)), (80, 32))
    angles = np.arange(8) * 0.2
    chain = np.column_stack([np.cos(angles), np.sin(angles), np.zeros((8, 30))])
    vectors = np.vstack([unrelated, cluster, cluster[:9], chain, 3 * chain[:2]]).astype(
        np.float32
    )
    vectors = rng.permutation(vectors)

    adjacency = unit(vectors.astype(float)) @ unit(vectors.astype(float)).T >= 0.95
    roots = corpus.smallest_reachable(len(vectors), np.argwhere(adjacency).tolist())
    expected = [
        (n, adjacency[n].sum() - 1, root, n == root) for n, root in enumerate(roots)
    ]
    rows = [
        {"vec_id": n, "embedding": vector, "label": n % 3}
        for n, vector in enumerate(vectors)
    ]
    embeddings_df = make_df(spark, rows, EMBEDDINGS_SCHEMA)
    result_df = find_near_duplicate_vectors(
        embeddings_df, recall=0.999999, block_rows=block_rows
    )
    assert sorted(collect_rows(result_df)) == expected


def test_counts_links_in_dense_cluster_without_pairwise_comparison(spark, monkeypatch):
    def assert_unsplit_bucket(cell, *_args):
        assert cell.num_rows <= 16
        return pa.table({})

    monkeypatch.setattr(
        "motevault.llm.embedding_dedup._compare_cell", assert_unsplit_bucket
    )
    vectors = 1 + np.random.default_rng(2).normal(0, 0.05, (3000, 16))
    rows = [
        {"vec_id": n, "embedding": vector.tolist()} for n, vector in enumerate(vectors)
    ]
    result_df = find_near_duplicate_vectors(
        make_df(spark, rows, EMBEDDINGS_SCHEMA), block_rows=16
    )
    assert set(collect_rows(result_df, "n_links", "component_id")) == {(2999, 0)}


def test_invalid_vectors_never_match_and_similarity_threshold_is_exact(spark, tmp_path):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [-np.inf, 1.0],
    ]
    above_threshold = [0.9501, (1 - 0.9501**2) ** 0.5]
    below_threshold = [0.9499, -((1 - 0.9499**2) ** 0.5)]
    vectors = [
        [1.0, 0.0],
        above_threshold,
        below_threshold,
        [1.0],
        [1.0, 0.0, 0.0],
        *invalid,
        *invalid,
    ]
    rows = [{"vec_id": n, "embedding": vector} for n, vector in enumerate(vectors)]
    tables_dir = corpus.write_table(tmp_path, rows, "embeddings", EMBEDDINGS_SCHEMA)
    singletons = [(n, 0, n, True) for n in range(2, len(vectors))]
    actual = sorted(collect_rows(queries.embedding_dedup(spark, tables_dir)))
    assert actual == [(0, 1, 0, True), (1, 1, 0, False), *singletons]


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    inputs = [
        (None, [1e200, 0.0]),
        (4, [1e-200, 0.0]),
        (4, [1e-200, 0.0]),
        (None, [0.0, 1.0]),
    ]
    rows = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in inputs]
    embeddings_df = make_df(spark, rows, "vec_id long, embedding array<double>")
    assert_same_rows(
        collect_rows(
            find_near_duplicate_vectors(corpus.with_conflicting_columns(embeddings_df))
        ),
        [(None, 2, 4, False), (4, 2, 4, True), (4, 2, 4, True), (None, 0, None, False)],
    )
    assert find_near_duplicate_vectors(make_df(spark, [], EMBEDDINGS_SCHEMA)).isEmpty()


@pytest.mark.parametrize("corpus_size", [10**3, 10**7])
def test_lsh_meets_target_recall_at_similarity_threshold(corpus_size):
    rng = np.random.default_rng(3)
    left, orthogonal = unit(rng.normal(size=(4000, 64))), rng.normal(size=(4000, 64))
    orthogonal = unit(
        orthogonal - left * (orthogonal * left).sum(axis=1, keepdims=True)
    )
    right = 0.95 * left + (1 - 0.95**2) ** 0.5 * orthogonal
    lsh = SignHash.for_recall(0.99, 0.95, corpus_size)
    left, right = lsh.sketches(left), lsh.sketches(right)
    shares_bucket = (lsh.buckets(left) == lsh.buckets(right)).any(axis=1)
    is_close = [lsh.close(pair)[0, 1] for pair in np.stack([left, right], axis=1)]
    assert (shares_bucket & is_close).mean() > 0.985


def test_shuffles_only_vectors_with_similar_sketches_once_per_pair(spark, monkeypatch):
    def count_shuffled_vectors(cell, *_args):
        return pa.table(
            {"node": cell["node"], "other": cell["node"], "links": [1] * len(cell)}
        )

    monkeypatch.setattr(
        "motevault.llm.embedding_dedup._compare_cell", count_shuffled_vectors
    )
    rng = np.random.default_rng(4)
    unrelated = rng.normal(size=(500, 128))
    vectors = np.vstack([unrelated, unrelated[:3] + rng.normal(0, 0.05, (3, 128))])
    rows = [
        {"vec_id": n, "embedding": vector.tolist()} for n, vector in enumerate(vectors)
    ]
    shuffled_df = find_near_duplicate_vectors(
        make_df(spark, rows, EMBEDDINGS_SCHEMA)
    ).filter("n_links > 0")
    near_duplicate_ids = [0, 1, 2, 500, 501, 502]
    assert dict(collect_rows(shuffled_df, "vec_id", "n_links")) == dict.fromkeys(
        near_duplicate_ids, 1
    )
