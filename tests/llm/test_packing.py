import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from motevault.llm import queries
from motevault.llm.packing import assemble_sequences, pack_pieces
from motevault.llm.packing_plan import fit_patterns, plan_layouts
from motevault.llm.solvers import nonnegative_least_squares
from motevault.llm.tokens import Encoder, tokenize_and_split
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, prose
from tests.support import make_df

TRICKY = (
    "it's  <|endoftext|>WE'LL\x1c12,5 é ́x ΟΔΟΣ ΟΔΟΣ. a　b 's",
    "a ~ b~ ~~ c",
    ".so?! e.g., 3.5 it's. don.'t a.\u0301 é. x-.",
    "x" * 300 + " " + "y" * 50,
)


def get_tokenizer_path(name: str) -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}.json"


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def assert_contiguous(rows: list, capacity: int) -> int:
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


def test_pieces_match_reference_tokenizer_and_pack_efficiently(spark, tmp_path):
    rng = random.Random(1)
    typical_texts = [prose(seed, rng.randrange(1, 700)) for seed in range(150)]
    at_capacity = "a " * 2047
    over_capacity = "a " * 2048
    long_text = prose(2, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *TRICKY,
        *typical_texts,
        *[prose(1)] * 40,
        at_capacity,
        over_capacity,
        long_text,
    ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k"))
    expected = []
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(ids), 2048)):
            chunk = ids[start : start + 2048]
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(chunk),
                    zlib.crc32(pack_token_ids(chunk)),
                )
            )

    tables_dir = corpus.write_table(tmp_path, corpus.make_document_rows(texts))
    rows = queries.sequence_packing(spark, tables_dir).collect()
    assert sorted(row[:5] for row in rows) == expected
    assert (
        assert_contiguous(rows, 2048) <= 1.03 * sum(row.length for row in rows) / 2048
    )


def test_word_cache_eviction_does_not_change_encoding(spark, monkeypatch):
    monkeypatch.setattr("motevault.llm.tokens._REMEMBERED_WORDS", 3)
    path = get_tokenizer_path("word_bpe_49k")
    texts = pa.array(["", *TRICKY, prose(1), " "])
    word_encoder = Encoder(spark, path, 0, word_by_word=True)
    text_encoder = Encoder(spark, path, 0)
    for batch in (texts, texts[1:3], texts[:1]):
        for actual, expected in zip(
            word_encoder.encode(batch), text_encoder.encode(batch), strict=True
        ):
            np.testing.assert_array_equal(actual, expected)


def test_documents_round_trip_through_assembled_sequences(spark):
    path = get_tokenizer_path("byte_bpe_50k")
    texts = [prose(seed, 3 * seed) for seed in range(12)]
    pieces = tokenize_and_split(
        corpus.documents(spark, texts), Encoder(spark, path, 50256), 128
    )
    tokens_by_doc = {}
    for row in assemble_sequences(pack_pieces(pieces, 128)).collect():
        chunks = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        tokens_by_doc |= dict(zip(row.doc_ids, chunks, strict=True))
    decoded = Tokenizer.from_file(path).decode_batch(
        [tokens_by_doc[n].tolist() for n in range(12)]
    )
    assert decoded == texts


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(make_df(spark, [{"length": length}], "length long"), 10, order=())


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.integers(1, 90),
    st.dictionaries(st.integers(1, 90), st.integers(0, 10**12), max_size=12),
)
def test_plan_allocates_exactly_one_slot_per_piece(capacity, counts):
    histogram = {
        length: count for length, count in counts.items() if length <= capacity
    }
    slot_counts = Counter()
    for layout in plan_layouts(histogram, capacity, classes=16):
        assert (
            0 <= layout.room == capacity - sum(length * n for length, n in layout.slots)
        )
        for length, n in layout.slots:
            slot_counts[length] += n * layout.sequences
    assert slot_counts == +Counter(histogram)


def test_large_corpus_packing_overhead_is_below_tenth_of_a_percent():
    lengths = (
        np.random.default_rng(1).lognormal(6.3, 0.9, 300_000).astype(int) % 2048 + 1
    )
    histogram = {
        length: count * 1000 for length, count in Counter(lengths.tolist()).items()
    }
    num_sequences = sum(layout.sequences for layout in plan_layouts(histogram, 2048))
    assert num_sequences < 1.001 * 1000 * lengths.sum() / 2048


def test_pattern_fit_finds_optimal_packing_missed_by_greedy_longest_first():
    assert fit_patterns(np.array([0, 0, 120, 60, 0, 0, 0, 0, 0, 0]), 3) == [
        ((4, 3, 3), 60)
    ]
    assert sum(layout.sequences for layout in plan_layouts({4: 60, 3: 120}, 10)) == 60


def test_nonnegative_least_squares_satisfies_kkt_conditions():
    rng = np.random.default_rng(2)
    matrix = rng.random((20, 60))
    target = rng.normal(1, 2, 20)
    solution = nonnegative_least_squares(matrix, target)
    neg_gradient = (target - matrix @ solution) @ matrix
    assert solution.min() == 0 < solution.max()
    assert neg_gradient.max() < 1e-6 and np.abs(neg_gradient[solution > 0]).max() < 1e-6
