import zlib
from itertools import product

import numpy as np
import pytest

from motevault.llm import queries
from motevault.llm.chain_crf import ChainCrf, fit_chain_crf
from motevault.llm.quality_classifier import fit_quality_model, score_quality
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, prose
from tests.support import make_df, collect_rows, get_sample_tables_dir

LABELS_SCHEMA = "doc_id long, quality int"


def junk(seed: int, length: int) -> str:
    """Generate deliberately corrupted prose as a low-quality example."""
    return (
        prose(seed, length).replace(" ", "### ")
        if seed % 2
        else prose(seed, length).upper()
    )


TEXTS = [
    (prose if seed % 3 else junk)(seed, 20 + 20 * (seed % 7)) for seed in range(90)
]
LABEL_ROWS = [{"doc_id": seed, "quality": int(seed % 3 != 0)} for seed in range(90)]


def enumerate_label_sequences(
    emissions: np.ndarray, transition_weight: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return all binary label sequences for one chain and their probabilities."""
    labels = np.array(list(product((0, 1), repeat=len(emissions))))
    potentials = np.exp(
        labels @ emissions
        + transition_weight * (labels[:, 1:] == labels[:, :-1]).sum(axis=1)
    )
    return labels, potentials / potentials.sum()


def test_crf_marginals_match_brute_force():
    chain_lengths = np.array([3, 0, 1, 6, 2, 0])
    features = np.random.default_rng(1).normal(size=(chain_lengths.sum(), 2))
    model = ChainCrf(np.array([1.5, -0.7]), 0.9)
    chains = np.split(features @ model.weights, np.cumsum(chain_lengths)[:-1])
    expected = [
        p @ labels
        for labels, p in (
            enumerate_label_sequences(chain, 0.9) for chain in chains if chain.size
        )
    ]
    np.testing.assert_allclose(
        model.marginals(features, chain_lengths), np.concatenate(expected)
    )


def test_crf_fit_recovers_true_parameters():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(1500, 4, 2))
    distributions = (
        enumerate_label_sequences(chain @ [2, -1], 1.2) for chain in features
    )
    sampled_labels = [
        rng.choice(labels, p=probabilities) for labels, probabilities in distributions
    ]
    model = fit_chain_crf(
        features.reshape(-1, 2), np.concatenate(sampled_labels), np.full(1500, 4)
    )
    assert [*model.weights, model.stickiness] == pytest.approx([2, -1, 1.2], abs=0.15)


def test_mixed_text_score_reflects_high_quality_fraction(spark):
    model = fit_quality_model(
        corpus.documents(spark, TEXTS), make_df(spark, LABEL_ROWS, LABELS_SCHEMA)
    )
    good, bad = prose(500, 120), junk(501, 40)
    long_low_quality_text = f"{prose(502, 4000)}\n{junk(503, 60_000)}"
    texts = [f"{good}\n\n{bad}", long_low_quality_text, None, "", " \n"]
    mixed_row, long_row, *blank_rows = collect_sorted_by_id(
        score_quality(corpus.documents(spark, texts), model)
    )
    assert np.round(mixed_row.line_scores).tolist() == [1, 1, 1, 0]
    assert mixed_row.score == pytest.approx(len(good) / len(good + bad), abs=0.12)
    assert long_row.score < 0.1
    assert [row.score for row in blank_rows] == [0, 0, 0]


def test_per_class_recall_is_high_on_held_out_sample_data(spark):
    tables_dir = get_sample_tables_dir("sf0.01")
    scored_df = queries.quality_classifier(spark, tables_dir).where("held_out")
    result = scored_df.join(
        spark.read.parquet(f"{tables_dir}/labels.parquet"), "doc_id"
    ).toPandas()
    assert (result.predicted == result.quality).groupby(
        result.quality
    ).mean().min() > 0.95


def test_held_out_labels_and_metadata_do_not_leak_into_scores(spark, tmp_path):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 3 == 1

    def run_classifier(name: str, label_rows: list[dict]) -> list[tuple]:
        (tables_dir := tmp_path / name).mkdir()
        corpus.write_table(
            tables_dir,
            corpus.make_document_rows([*TEXTS, *EDGE_CASE_TEXTS], source=name),
        )
        corpus.write_table(tables_dir, label_rows, "labels", LABELS_SCHEMA)
        return sorted(collect_rows(queries.quality_classifier(spark, str(tables_dir))))

    flipped_labels = [
        row | {"quality": row["quality"] ^ is_held_out(row["doc_id"])}
        for row in LABEL_ROWS
    ]
    result = run_classifier("true", LABEL_ROWS)
    assert result == run_classifier("flipped", flipped_labels)
    assert all(
        held_out == is_held_out(doc_id) and 0 <= score <= 1
        for doc_id, held_out, score, _ in result
    )


def test_training_ignores_invalid_labels_and_documents_over_line_limit(spark):
    documents = corpus.documents(spark, [f"{text}\nTwo more\nlines." for text in TEXTS])
    invalid_labels = [(None, 1), (1, None), (2, 7), (3, 0), (3, 1), (1000, 1)]
    labels = make_df(
        spark,
        [{"doc_id": doc_id, "quality": value} for doc_id, value in invalid_labels],
        LABELS_SCHEMA,
    )
    assert not fit_quality_model(documents, labels).weights.any()
    capped_model = fit_quality_model(
        documents, make_df(spark, LABEL_ROWS, LABELS_SCHEMA), max_lines=2
    )
    assert set(collect_rows(score_quality(documents, capped_model), "score")) == {
        (0.5,)
    }
