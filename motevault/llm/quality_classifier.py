"""Score documents by their fraction of high-quality text, using a conditional random field (CRF).

The CRF labels each line from its own and its neighbours' features. It is trained on document-level
labels, which are propagated to every line. Several documents are concatenated into each training
chain so that the model also sees quality transitions within a text.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motevault.llm.batches import (
    group_offsets,
    flatten,
    map_text_batches,
    group_indices,
)
from motevault.llm.chain_crf import ChainCrf, fit_chain_crf
from motevault.llm.line_features import (
    MEASURE_COUNT,
    extract_line_features,
    add_neighbour_features,
)
from motevault.llm.text import document_text
from motevault.operators.sampling import sample_by_hash
from motevault.scratch import materialize, materialize_with_count, release_tables

_DOCUMENTS_PER_CHAIN = 8


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_lines: int = 100_000,
) -> ChainCrf:
    """Train a CRF on a sample of documents whose ``doc_id`` has a ``quality`` label of 0 or 1.

    Documents are sampled whole by a hash of the id, up to ``max_documents`` documents and
    ``max_lines`` lines in total. Duplicate rows count once, and ids that are null or have
    conflicting labels are excluded. With no labels, the model scores every line 0.5.
    """
    valid_labels_df, n_labelled = materialize_with_count(
        labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .filter("quality IN (0, 1)")
    )
    sampled_labels_df = sample_by_hash(
        valid_labels_df, F.xxhash64("doc_id"), max_documents, n_labelled
    )
    sampled_df = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    texts_df = sampled_df.select(
        F.xxhash64("doc_id", "text").alias("pick"),
        "quality",
        document_text().alias("text"),
    )
    schema = "pick long, quality double, n_lines long, measures array<double>"
    features_df = materialize(map_text_batches(texts_df, _featurize_examples, schema))
    examples = _limit_examples(features_df, max_documents, max_lines)
    release_tables(valid_labels_df, features_df)

    line_counts = examples["n_lines"].to_numpy()
    flat_features, _ = flatten(examples["measures"].combine_chunks())
    line_labels = np.repeat(examples["quality"].to_numpy(), line_counts)
    chain_sizes = np.bincount(
        np.arange(len(line_counts)) // _DOCUMENTS_PER_CHAIN, line_counts
    ).astype(np.int64)
    features = add_neighbour_features(
        flat_features.to_numpy().reshape(-1, MEASURE_COUNT), chain_sizes
    )
    return fit_chain_crf(features, line_labels, chain_sizes)


def score_quality(documents: DataFrame, model: ChainCrf) -> DataFrame:
    """Return each document's ``doc_id``, ``line_scores`` and their length-weighted mean ``score``.

    A line's score is its marginal probability of being high quality; blank lines are not scored.
    Null, empty or blank text scores 0, and long text is not truncated. Scores depend only on the
    text, so identical texts get the same score. Returns one row per input row, including null or
    duplicate ids, so empty input gives empty output. Other columns are ignored.
    """

    def score_batch(batch: pa.RecordBatch) -> tuple:
        lines = extract_line_features(batch["text"])
        line_scores = model.marginals(
            add_neighbour_features(lines.measures, lines.per_text), lines.per_text
        )
        text_indices = group_indices(lines.per_text)
        weighted_sums = np.bincount(
            text_indices, line_scores * lines.lengths, len(batch)
        )
        scores = weighted_sums / np.maximum(
            np.bincount(text_indices, lines.lengths, len(batch)), 1
        )
        return (
            batch["doc_id"],
            scores,
            pa.ListArray.from_arrays(group_offsets(lines.per_text), line_scores),
        )

    texts_df = documents.select(
        F.col("doc_id").cast("long"), document_text().alias("text")
    )
    return map_text_batches(
        texts_df, score_batch, "doc_id long, score double, line_scores array<double>"
    )


def _featurize_examples(batch: pa.RecordBatch) -> tuple:
    lines = extract_line_features(batch["text"])
    offsets = group_offsets(lines.per_text) * MEASURE_COUNT
    features = pa.ListArray.from_arrays(offsets, lines.measures.ravel())
    return batch["pick"], batch["quality"], lines.per_text, features


def _limit_examples(
    features_df: DataFrame, max_documents: int, max_lines: int
) -> pa.Table:
    """Collect examples in ``pick`` hash order, skipping any that would exceed the line budget."""
    candidates_df = (
        features_df.select("pick", "n_lines")
        .distinct()
        .orderBy("pick")
        .limit(max_documents)
    )
    selected_keys, remaining_lines = [], max_lines
    for sampling_key, n_lines in candidates_df.collect():
        if n_lines <= remaining_lines:
            selected_keys.append(sampling_key)
            remaining_lines -= n_lines
    selected_keys_df = features_df.sparkSession.createDataFrame(
        pa.table({"pick": pa.array(selected_keys, pa.int64())})
    )
    examples_df = features_df.join(
        F.broadcast(selected_keys_df), "pick"
    ).dropDuplicates(["pick"])
    return examples_df.toArrow().sort_by("pick")
