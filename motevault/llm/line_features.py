"""Extract character, word and neighbouring-line features for each line of a text."""

from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from motevault.llm.batches import flatten, group_indices, to_bytes
from motevault.llm.text import STOP_WORDS, WHITE_SPACE

# The remaining ASCII bytes form one extra class. Non-ASCII bytes count as lowercase letters.
_BYTE_CLASSES = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    WHITE_SPACE,
    ".,;:'\"()-",
    "!?",
)
_WORD_MEASURES = 5
MEASURE_COUNT = len(_BYTE_CLASSES) + 1 + _WORD_MEASURES


class Lines(NamedTuple):
    """Features and lengths of non-blank lines, flattened across texts, and line counts per text."""

    measures: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray


def extract_line_features(texts: pa.Array) -> Lines:
    lines, line_counts = flatten(pc.split_pattern(texts, "\n"))
    lines = pc.ascii_trim_whitespace(lines)
    is_non_blank = pc.binary_length(lines).to_numpy() > 0
    lines = lines.filter(is_non_blank)
    text_indices = group_indices(line_counts)[is_non_blank]
    return Lines(
        np.column_stack(
            [*_byte_class_ratios(lines), *_word_features(lines, text_indices)]
        ),
        pc.utf8_length(lines).to_numpy(),
        np.bincount(text_indices, minlength=len(texts)),
    )


def add_neighbour_features(features: np.ndarray, chain_sizes: np.ndarray) -> np.ndarray:
    """Concatenate a bias term, each line's features, and those of the previous and next lines."""
    same_chain = (np.diff(group_indices(chain_sizes)) == 0)[:, None]
    prev_features = np.zeros_like(features)
    next_features = np.zeros_like(features)
    prev_features[1:], next_features[:-1] = (
        features[:-1] * same_chain,
        features[1:] * same_chain,
    )
    return np.column_stack(
        [np.ones(len(features)), features, prev_features, next_features]
    )


def _byte_class_ratios(lines: pa.Array) -> list[np.ndarray]:
    byte_to_class = np.zeros(256, np.uint8)
    byte_to_class[:128] = len(_BYTE_CLASSES)
    for class_id, chars in enumerate(_BYTE_CLASSES):
        byte_to_class[list(chars.encode())] = class_id
    data, offsets = to_bytes(lines)
    byte_counts = np.diff(offsets)
    n_classes = len(_BYTE_CLASSES) + 1
    bin_indices = np.repeat(np.arange(len(lines)) * n_classes, byte_counts)
    bin_indices += np.frombuffer(data.tobytes().translate(byte_to_class), np.uint8)
    return list(
        np.bincount(bin_indices, minlength=len(lines) * n_classes)
        .reshape(-1, n_classes)
        .T
        / byte_counts
    )


def _word_features(lines: pa.Array, text_indices: np.ndarray) -> list[np.ndarray]:
    """Compute word-level features for each line.

    Returns the scaled log word count and the ratios of stop words, distinct words, consecutive
    repeated words, and bigrams that occur more than once in the same text.
    """
    words, word_counts = flatten(pc.ascii_split_whitespace(lines))
    encoded = words.dictionary_encode()
    word_ids = encoded.indices.to_numpy().astype(np.int64)
    line_indices = group_indices(word_counts)
    vocab_size = len(encoded.dictionary)

    is_stop_word = pc.is_in(encoded.dictionary, pa.array(sorted(STOP_WORDS)))
    same_line = line_indices[1:] == line_indices[:-1]
    bigram_keys = (
        (text_indices[line_indices[1:]] * vocab_size + word_ids[1:]) * vocab_size
        + word_ids[:-1]
    )[same_line]
    _, bigram_ids, bigram_counts = np.unique(
        bigram_keys, return_inverse=True, return_counts=True
    )
    sorted_word_keys = np.sort(line_indices * vocab_size + word_ids)

    def compute_ratio(matched_line_indices: np.ndarray) -> np.ndarray:
        return np.bincount(matched_line_indices, minlength=len(lines)) / word_counts

    return [
        np.log1p(word_counts) / 5,
        compute_ratio(
            line_indices[is_stop_word.to_numpy(zero_copy_only=False)[word_ids]]
        ),
        compute_ratio(line_indices[np.diff(sorted_word_keys, prepend=-1) != 0]),
        compute_ratio(line_indices[1:][same_line & (word_ids[1:] == word_ids[:-1])]),
        compute_ratio(line_indices[1:][same_line][bigram_counts[bigram_ids] > 1]),
    ]
