from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from motevault.llm import queries, queries_sql
from motevault.llm.line_dedup import dedup_batch, dedup_lines, to_cleaned_documents
from motevault.llm.line_index import LineIndex
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, prose
from tests.support import make_df, collect_rows, get_sample_tables_dir

LINE_COUNTS_SCHEMA = "line_hash binary, n_documents long"


@pytest.mark.parametrize("tables", ["built", "sample"])
def test_query_matches_reference_sql(spark, tmp_path, tables):
    boilerplate_texts = [
        f"{' ' * n}Menu\r\n\nÉté\nown {n}\n{'rare' if n else 'MENU'}" for n in range(10)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boilerplate_texts,
        "menu",
        "été\n" * 12,
        " menu",
        prose(1, 60_000) + "\nMENU",
    ]
    tables_dir = corpus.write_table(tmp_path, corpus.make_document_rows(texts))
    tables_dir = tables_dir if tables == "built" else get_sample_tables_dir("sf0.01")
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{tables_dir}/documents.parquet'"
        )
        expected = connection.sql(queries_sql.LINE_DEDUP).fetchall()
    assert any(n_dropped for _, _, n_dropped, _ in expected)
    assert sorted(collect_rows(queries.line_dedup(spark, tables_dir))) == sorted(
        expected
    )


def test_removes_common_lines_from_all_documents_and_preserves_other_lines(spark):
    texts = ["Ad\n first \n\nad ", "\tAD", "twice\ntwice\ntwice\nad", "twice", None]
    cleaned_df = to_cleaned_documents(
        dedup_lines(corpus.documents(spark, texts), 3, batches=2)
    )
    assert [(row.text, row.n_chars) for row in collect_sorted_by_id(cleaned_df)] == [
        (" first \n", 8),
        ("", 0),
        ("twice\ntwice\ntwice", 17),
        ("twice", 5),
        (None, 0),
    ]


def test_incremental_dedup_drops_line_in_batch_where_it_reaches_threshold(
    spark, tmp_path
):
    def run_batch(batch_id: int) -> list[tuple]:
        reopened_index = LineIndex(
            spark, str(tmp_path / "it's here"), 3, fanout=2, buckets=2 + batch_id
        )
        documents_df = corpus.documents(spark, [f"footer\nown {batch_id}"])
        return collect_rows(
            dedup_batch(documents_df, reopened_index, batch_id), "kept_text"
        )

    assert run_batch(0) == [("footer\nown 0",)]
    assert run_batch(1) == run_batch(1) == [("footer\nown 1",)]
    assert run_batch(2) == [("own 2",)]
    for out_of_order_id in (1, 4):
        with pytest.raises(ValueError):
            run_batch(out_of_order_id)


def test_runs_are_sorted_and_compacted_by_level_without_shuffle(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path), fanout=2, buckets=3)
    for batch_id in range(5):
        counts = [
            {"line_hash": bytes([n]), "n_documents": 1} for n in range(20, batch_id, -1)
        ]
        index.add(batch_id, make_df(spark, counts, LINE_COUNTS_SCHEMA))
    (tmp_path / "level0-from5-to6-buckets3-unfinished").mkdir()

    assert [run[:3] for run in index.runs()] == [(2, 0, 4), (0, 4, 5)]
    assert len(index.superseded()) == 6
    assert dict(collect_rows(index.counts())) == {
        bytes([n]): min(n, 5) for n in range(1, 21)
    }
    assert "Exchange" not in corpus.get_physical_plan(index.counts())
    for run in index.runs():
        files = list(Path(run.path.removeprefix("file:")).glob("*.parquet"))
        assert len(files) == 3
        for file in files:
            hashes = pq.read_table(file)["line_hash"].to_pylist()
            assert hashes == sorted(hashes)
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_add_skips_lines_already_common_in_any_run(spark, tmp_path):
    def make_counts_df(**line_counts: int):
        rows = [
            {"line_hash": line.encode(), "n_documents": n}
            for line, n in line_counts.items()
        ]
        return make_df(spark, rows, LINE_COUNTS_SCHEMA)

    index = LineIndex(spark, str(tmp_path), min_documents=3, fanout=3, buckets=2)
    index.add(0, make_counts_df(menu=3, footer=2))
    index.add(1, make_counts_df(menu=5, footer=1, own=2))

    assert dict(collect_rows(index.counts())) == {b"menu": 3, b"footer": 3, b"own": 2}
    assert sorted(collect_rows(index.common())) == [(b"footer",), (b"menu",)]
    plan = corpus.get_physical_plan(index.undecided(make_counts_df(menu=1, own=1)))
    assert (plan.count("Exchange"), plan.count("SortMergeJoin")) == (1, 2)
    with pytest.raises(ValueError, match="up to 3 documents"):
        LineIndex(spark, str(tmp_path), min_documents=4)
