from collections import Counter

import pytest

from motevault.llm import mixing, queries
from motevault.llm.mixing import MixConfig, mix_documents, named_weights, plan_mix
from tests.llm import corpus
from tests.llm.corpus import DOCUMENTS_SCHEMA
from tests.support import make_df, collect_rows


def make_source_rows(
    word_counts: dict[str | None, int], words_each: int = 1
) -> list[dict]:
    sources = [
        source
        for source, count in word_counts.items()
        for _ in range(count // words_each)
    ]
    return [
        {"doc_id": doc_id, "text": "word " * words_each, "source": source}
        for doc_id, source in enumerate(sources)
    ]


def test_redistributes_excess_budget_from_capped_sources(spark, tmp_path):
    # A 1,500-word budget is split by weight: Z=5, a=2, é=1, 😀=5 and null=2.
    # Z and 😀 are capped immediately; null is capped only after receiving part of their excess.
    rows = make_source_rows({"a": 500, None: 190, "é": 300, "Z": 10}, words_each=10)
    rows.append({"doc_id": 999, "text": None, "source": "😀"})
    result = queries.source_mix(spark, corpus.write_table(tmp_path, rows)).collect()
    assert {row.source: row.target for row in result} == pytest.approx(
        {"Z": 20, "😀": 0, None: 380, "a": 1100 * 2 / 3, "é": 1100 / 3}
    )
    assert {row.source: row.source_size for row in result}[None] == 190
    assert all(row.taken in (row.size, 2 * row.size) for row in result)


def test_copy_count_is_stochastically_rounded_sampling_rate(spark):
    documents_df = make_df(
        spark,
        make_source_rows({"a": 4000, "b": 4000, "unlisted": 2000}),
        DOCUMENTS_SCHEMA,
    )
    config = MixConfig(named_weights({"a": 9, "b": 1.0}))
    histogram = Counter(
        collect_rows(plan_mix(documents_df, config), "source", "copies")
    )
    assert set(histogram) == {("a", 2), ("a", 3), ("b", 0), ("b", 1), ("unlisted", 0)}
    assert histogram["a", 3] == pytest.approx(1000, abs=90)
    assert histogram["b", 1] == pytest.approx(1000, abs=90)


def test_mix_depends_on_seed_but_not_partitioning_or_join_strategy(spark, monkeypatch):
    documents_df = make_df(
        spark, make_source_rows({"a": 200, None: 100}), DOCUMENTS_SCHEMA
    )
    config = MixConfig(named_weights({}, default=1.0))
    planned_copies = +Counter(
        dict(collect_rows(plan_mix(documents_df, config), "doc_id", "copies"))
    )

    def count_output_copies(config: MixConfig) -> Counter:
        return Counter(
            row.doc_id
            for row in mix_documents(documents_df.repartition(5), config).collect()
        )

    assert count_output_copies(MixConfig(config.weigh, seed=1)) != planned_copies
    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", 0)
    assert count_output_copies(config) == planned_copies


def test_caps_every_source_when_budget_exceeds_all_caps(spark):
    documents_df = make_df(spark, make_source_rows({"a": 3, "b": 1}), DOCUMENTS_SCHEMA)
    config = MixConfig(named_weights({"a": 1, "b": 1}), budget=10, max_rate=3)
    assert collect_rows(plan_mix(documents_df, config), "copies") == [(3,)] * 4
