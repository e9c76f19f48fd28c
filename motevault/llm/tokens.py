"""Tokenize texts and split the token ids into pieces that fit in a training sequence."""

from collections.abc import Iterator, Sequence
from itertools import batched
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from motevault.llm.batches import (
    group_offsets,
    flatten,
    from_bytes,
    map_text_batches,
    group_indices,
    to_bytes,
)
from motevault.llm.text import document_text

TOKEN_ID_DTYPE = np.dtype("<u4")
_ID_BYTES = TOKEN_ID_DTYPE.itemsize

# These limit each worker's word cache to about 150 MB for typical text.
_REMEMBERED_WORDS = 1_000_000
_MAX_CACHED_WORD_LENGTH = 40

# Each distinct word is looked up once per batch, so larger batches than usual are more efficient.
_BATCH_BYTES = 8 << 20
_WORDS_PER_TEXT = 200
_SENTINEL = "~"


class Encoder:
    """A broadcast tokenizer. Only the driver needs access to the `tokenizers` file at ``path``.

    Set ``word_by_word`` if the tokenizer splits on and discards whitespace, and also splits between
    a letter and a punctuation mark. This produces the same ids many times faster, because each
    worker encodes a word once and caches the result.
    """

    def __init__(
        self, spark: SparkSession, path: str, end_id: int, word_by_word: bool = False
    ) -> None:
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)
        # Workers reuse broadcast values across tasks, so this acts as a per-worker cache.
        self._remembered = spark.sparkContext.broadcast({})
        special_chars = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._detachable = set(punctuation) - set(special_chars)
        self._end_id = end_id
        self._word_by_word = word_by_word

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text counts, appending ``end_id`` to each text."""
        if self._word_by_word:
            words, word_counts = flatten(
                pc.ascii_split_whitespace(
                    _separate_punctuation(self._detachable, texts)
                )
            )
            dict_array = words.dictionary_encode()
            data, offsets = to_bytes(
                self._recall(dict_array.dictionary).take(dict_array.indices)
            )
            offsets = offsets[group_offsets(word_counts)]
        else:
            data, offsets = to_bytes(
                pa.array(self._ids(texts.to_pylist()), pa.large_binary())
            )
        offsets = offsets // _ID_BYTES
        return (
            np.insert(data.view(TOKEN_ID_DTYPE), offsets[1:], self._end_id),
            np.diff(offsets) + 1,
        )

    def _recall(self, distinct_words: pa.Array) -> pa.Array:
        cache: dict[str, bytes] = self._remembered.value
        if len(cache) > _REMEMBERED_WORDS:
            cache.clear()
        words = distinct_words.to_numpy(zero_copy_only=False)
        encoded_words = list(map(cache.get, words))
        cache_misses = [i for i, ids in enumerate(encoded_words) if ids is None]
        for i, ids in zip(
            cache_misses, self._ids_of_words(words[cache_misses]), strict=True
        ):
            encoded_words[i] = ids
            if len(words[i]) <= _MAX_CACHED_WORD_LENGTH:
                cache[words[i]] = ids
        return pa.array(encoded_words, pa.large_binary())

    def _ids_of_words(self, words: Sequence[str]) -> Iterator[bytes]:
        """Encode batches of words as sentinel-delimited texts, which halves the cost per word."""
        (delimiter,) = self._ids([_SENTINEL])
        for batch in batched(words, _WORDS_PER_TEXT):
            parts = (
                self._ids([f" {_SENTINEL} ".join(batch)])[0].split(delimiter)
                if delimiter
                else []
            )
            # The delimiter bytes can also occur within a word's ids, or span two adjacent ids.
            is_valid = len(parts) == len(batch) and not any(
                len(ids) % _ID_BYTES for ids in parts
            )
            yield from parts if is_valid else self._ids(batch)

    def _ids(self, texts: Sequence[str]) -> list[bytes]:
        encodings = self._tokenizer.value.encode_batch_fast(
            texts, add_special_tokens=False
        )
        return [
            np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes() for encoding in encodings
        ]


def tokenize_and_split(
    documents: DataFrame, encoder: Encoder, max_tokens: int
) -> DataFrame:
    """Tokenize each document, splitting it into pieces only if it exceeds ``max_tokens``.

    Output rows contain ``doc_id``, the zero-based ``piece`` index, its ``start`` token offset, its
    ``length`` and its ``ids`` as little-endian uint32 values. Every piece except a document's last
    is full. Null or empty text encodes to just the end id. Rows are processed independently, even
    with null or duplicate ids; empty input produces empty output. Other columns are ignored.
    """

    def tokenize_batch(batch: pa.RecordBatch) -> tuple:
        ids, token_counts = encoder.encode(batch["text"])
        piece_counts = -(-token_counts // max_tokens)
        doc_idx = group_indices(piece_counts)
        piece_idx = np.arange(len(doc_idx)) - group_offsets(piece_counts)[doc_idx]
        lengths = np.minimum(token_counts[doc_idx] - piece_idx * max_tokens, max_tokens)
        pieces = from_bytes(ids, group_offsets(lengths) * _ID_BYTES, pa.large_binary())
        return (
            batch["doc_id"].take(doc_idx),
            piece_idx,
            piece_idx * max_tokens,
            lengths,
            pieces,
        )

    texts = documents.select(
        F.col("doc_id").cast("long"), document_text().alias("text")
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_text_batches(texts, tokenize_batch, schema, _BATCH_BYTES)


def _separate_punctuation(punct_chars: set[str], texts: pa.Array) -> pa.Array:
    """Insert a space between a letter and any of ``punct_chars`` to reduce word cardinality."""
    data, offsets = to_bytes(texts)
    is_punct = bytes(chr(code) in punct_chars for code in range(256))
    prev_idx = np.flatnonzero(
        np.frombuffer(data[1:].tobytes().translate(is_punct), bool)
    )
    insert_idx = prev_idx[np.isin(data[prev_idx], list(ascii_letters.encode()))] + 1
    spaced = np.insert(data, insert_idx, ord(" "))
    return from_bytes(
        spaced, offsets + np.searchsorted(insert_idx, offsets), pa.large_string()
    )
