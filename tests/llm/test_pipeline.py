from collections import Counter

import pytest

import corpus_pipeline
from motevault.llm import recipe
from tests.llm import corpus
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
)
from tests.llm.test_packing import assert_contiguous
from tests.support import make_df, collect_rows


def test_each_stage_processes_previous_stage_output(spark, shared_folder, tmp_path):
    # The first footer is boilerplate; the second would qualify only if rejected documents were counted.
    common_footer = prose(100, 40)
    rare_footer = prose(101, 10)
    clean_texts = [prose(seed) for seed in range(10)] + [
        f"{prose(10)}\n{rare_footer}",
        prose(11, 20_000),
    ]
    with_footers = [f"{text}\n{common_footer}" for text in clean_texts]
    duplicate_after_cleaning = clean_texts[0]
    too_short = [rare_footer] * 9
    texts = [*with_footers, duplicate_after_cleaning, *too_short, *EDGE_CASE_TEXTS]

    result = corpus_pipeline.run(
        spark, corpus.write_table(tmp_path, corpus.make_document_rows(texts))
    )
    piece_columns = ["doc_id", "piece", "length", "ids_crc32"]
    piece_counts = Counter(collect_rows(result, *piece_columns))
    assert len(list(shared_folder.glob("*/*"))) == 1
    expected = recipe.build_packing_index(corpus.documents(spark, clean_texts))
    assert set(piece_counts) == set(collect_rows(expected, *piece_columns))
    assert set(piece_counts.values()) == {1, 2}
    assert_contiguous(result.collect(), recipe.SEQUENCE_TOKENS)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_does_not_modify_edge_case_rows_or_extra_columns(spark, name, stage):
    duplicate = {"doc_id": -1, "text": prose(1), "source": "web"}
    rows = [
        *corpus.make_document_rows(EDGE_CASE_TEXTS),
        duplicate,
        duplicate,
        {},
        {"text": prose(2)},
    ]
    documents = corpus.with_conflicting_columns(make_df(spark, rows, DOCUMENTS_SCHEMA))
    result = stage(spark, documents, "")
    actual = result.collect()
    assert result.dtypes == documents.dtypes
    assert set(actual) <= set(documents.collect())
    assert {prose(1), prose(2)} <= {row.text for row in actual}
    assert all(
        row[column] == f"own {column}"
        for row in actual
        for column in CONFLICTING_COLUMN_NAMES
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, corpus.write_table(tmp_path, [])).collect() == []
