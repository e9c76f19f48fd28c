"""Helpers for building small synthetic text corpora for tests."""

import random
import re
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_arrow_table, make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "one",
    "Two words",
    "É é İ ß 😀 no break line\x85end\x00nul",
    "  Padded \r\nline\n",
)

# Intermediate and output column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "document key kept node size copies rate draw salt target weight n_words failed_rules hashes "
    "fingerprint component_id place kept_text n_dropped piece length offset sequence_id ids score "
    "spans known notices digest n_links quality pick line a.b"
).split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
_FUNCTION_WORDS = "the of and to in is".split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def prose(seed: int, length: int = 80) -> str:
    """Generate ``length`` random words, with ten words per sentence and four sentences per line."""
    rng = random.Random(seed)

    def make_word(position: int) -> str:
        word = "".join(rng.choices(_SYLLABLES, k=3))
        word = rng.choice(_FUNCTION_WORDS) if position % 4 == 1 else word
        separator = (
            ".\n" if position % 40 == 39 else ". " if position % 10 == 9 else " "
        )
        return (word.capitalize() if position % 10 == 0 else word) + separator

    return "".join(map(make_word, range(length))).rstrip()


def make_document_rows(texts: Iterable[str | None], **overrides) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text, "source": "web", "n_chars": len(text or "")}
        | overrides
        for doc_id, text in enumerate(texts)
    ]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, make_document_rows(texts), DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def write_table(
    tables_dir: Path,
    rows: Iterable[Mapping],
    name: str = "documents",
    schema: str = DOCUMENTS_SCHEMA,
) -> str:
    pq.write_table(make_arrow_table(rows, schema), tables_dir / f"{name}.parquet")
    return str(tables_dir)


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row[0])


def smallest_reachable(n_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Label each node in ``range(n_nodes)`` with the minimum ID in its connected component."""
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
