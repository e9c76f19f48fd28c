"""Classify paragraphs by licence family using logistic regression on word n-grams.

The features are the unigrams and bigrams of the licence templates. The model is trained on
corrupted templates embedded in background text, with background text alone as the *unknown* class.
A third of the examples is held out to calibrate the probabilities and the margin that a family
needs over *unknown*.
"""

import math
import random
from collections.abc import Iterator, Mapping, Sequence
from itertools import compress
from string import ascii_letters, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from motevault.llm.batches import (
    group_offsets,
    flatten,
    from_bytes,
    group_indices,
    to_bytes,
)
from motevault.llm.licence_templates import LOOKALIKES
from motevault.llm.solvers import minimize

UNKNOWN = 0
_EXAMPLES_PER_FAMILY = 150
_CORRUPTION_RATE = 0.08
_RIDGE_PENALTY = 0.3
# Maximum span of a multi-line notice, as a multiple of the longest template's length.
# Without this limit, the common bigrams in any long text would add up to a false match.
_PASSAGE_SPAN_FACTOR = 2
_GAP_COST = 0.25


class Features(NamedTuple):
    """A sparse binary paragraph-by-n-gram matrix, stored as (``row``, ``gram``) coordinates."""

    rows: int
    row: np.ndarray
    gram: np.ndarray

    def times(self, matrix: np.ndarray) -> np.ndarray:
        sizes = np.bincount(self.row, minlength=self.rows)
        result = np.zeros((self.rows, matrix.shape[1]))
        result[sizes > 0] = np.add.reduceat(
            matrix[self.gram], group_offsets(sizes)[:-1][sizes > 0]
        )
        return result

    def transposed(self, vocab_size: int) -> "Features":
        order = np.argsort(self.gram, kind="stable")
        return Features(vocab_size, self.gram[order], self.row[order])

    def only(self, row_mask: np.ndarray) -> "Features":
        """Select the rows where ``row_mask`` is true."""
        entry_mask = row_mask[self.row]
        return Features(
            row_mask.sum(),
            (np.cumsum(row_mask) - 1)[self.row[entry_mask]],
            self.gram[entry_mask],
        )


class Passage(NamedTuple):
    """A span of ``words`` and its ``lines``, containing ``pairs`` distinct template bigrams."""

    family: str
    pairs: int
    words: range
    lines: range


class Vocabulary:
    """The unigrams and bigrams of a set of texts, lowercased and with every digit mapped to 0."""

    def __init__(self, texts: pa.Array) -> None:
        words, word_counts = _tokenize(texts)
        self.words = words.unique()
        word_ids = pc.index_in(words, self.words).to_numpy().astype(np.int64)
        self._pairs = np.unique(
            self._pair_codes(word_ids)[np.diff(group_indices(word_counts)) == 0]
        )
        self.size = len(self.words) + len(self._pairs)

    def features(self, paragraphs: pa.Array) -> Features:
        words, word_counts = _tokenize(paragraphs)
        word_ids = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        positions = np.flatnonzero(word_ids >= 0)
        word_ids = word_ids[positions].astype(np.int64)
        row_ids = np.searchsorted(group_offsets(word_counts), positions, "right") - 1

        bigrams = self._pair_codes(word_ids)
        is_known = (
            (np.diff(positions) == 1)
            & (np.diff(row_ids) == 0)
            & np.isin(bigrams, self._pairs)
        )
        bigram_ids = len(self.words) + np.searchsorted(self._pairs, bigrams[is_known])
        flat_indices = np.sort(
            np.append(
                row_ids * self.size + word_ids,
                row_ids[1:][is_known] * self.size + bigram_ids,
            )
        )
        unique_indices = flat_indices[np.diff(flat_indices, prepend=-1) > 0]
        return Features(len(paragraphs), *np.divmod(unique_indices, self.size))

    def running_pairs(
        self, lines: pa.Array, doc_indices: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find known bigrams in ``lines``, including across line breaks within a document.

        Return each bigram's global word position, its feature id, and the line indices of its
        first and second words.
        """
        words, word_counts = _tokenize(lines)
        word_ids = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        positions = np.flatnonzero(word_ids >= 0)
        line_indices = (
            np.searchsorted(group_offsets(word_counts), positions, "right") - 1
        )
        bigrams = self._pair_codes(word_ids[positions].astype(np.int64))
        is_known = (
            (np.diff(positions) == 1)
            & (np.diff(doc_indices[line_indices]) == 0)
            & np.isin(bigrams, self._pairs)
        )
        bigram_ids = len(self.words) + np.searchsorted(self._pairs, bigrams[is_known])
        return (
            positions[:-1][is_known],
            bigram_ids,
            line_indices[:-1][is_known],
            line_indices[1:][is_known],
        )

    def _pair_codes(self, word_ids: np.ndarray) -> np.ndarray:
        return word_ids[:-1] * len(self.words) + word_ids[1:]


class LicenceModel:
    """A licence family classifier trained on ``templates``, with ``background`` as negatives.

    A prediction is confirmed if the paragraph contains at least a ``min_overlap`` fraction of the
    bigrams in one of the family's templates.
    """

    def __init__(
        self,
        templates: Mapping[str, Sequence[str]],
        background: Sequence[str],
        min_overlap: float = 0.7,
    ) -> None:
        self.families = np.array(["unknown", *templates])
        self._min_overlap = min_overlap
        notices = pa.array(
            [notice for family in templates.values() for notice in family]
        )
        self._vocabulary = Vocabulary(notices)
        self._template_family = 1 + group_indices(
            np.array([len(family) for family in templates.values()])
        )

        template_features = self._vocabulary.features(notices)
        bigram_matrix = np.zeros((self._vocabulary.size, len(notices)))
        bigram_matrix[template_features.gram, template_features.row] = (
            template_features.gram >= len(self._vocabulary.words)
        )
        self._template_shares = bigram_matrix / np.maximum(bigram_matrix.sum(axis=0), 1)
        self._passage_words = _PASSAGE_SPAN_FACTOR * _tokenize(notices)[1].max()

        overlaps = self._features(background).times(self._template_shares).max(axis=1)
        negatives = list(compress(background, overlaps < min_overlap))
        texts, labels = zip(
            *_generate_training_examples(templates, negatives), strict=True
        )
        self._weights, self._bias = self._fit(self._features(texts), np.array(labels))

    def notices(self, paragraphs: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the index, family, probability and overlap of each confirmed paragraph."""
        features = self._vocabulary.features(paragraphs)
        probabilities = _softmax(features.times(self._weights) + self._bias)
        is_candidate = probabilities.argmax(axis=1) != UNKNOWN
        probabilities = probabilities[is_candidate]
        family = probabilities.argmax(axis=1)

        overlaps = features.only(is_candidate).times(self._template_shares)
        overlap = np.round(
            (overlaps * (self._template_family == family[:, None])).max(axis=1), 9
        )
        columns = (
            np.flatnonzero(is_candidate),
            self.families[family],
            probabilities.max(axis=1),
            overlap,
        )
        return tuple(column[overlap >= self._min_overlap] for column in columns)

    def passages(self, lines: pa.Array, doc_indices: np.ndarray) -> Iterator[Passage]:
        """Yield spans that meet the minimum overlap with a template, ignoring line breaks.

        ``doc_indices`` maps each of the ``lines`` to its document.
        """
        positions, bigram_ids, first_line, last_line = self._vocabulary.running_pairs(
            lines, doc_indices
        )
        # Offset each document's positions so that no passage crosses a document boundary.
        positions = positions + doc_indices[first_line] * self._passage_words
        for family, bigram_weights in zip(
            self._template_family, self._template_shares.T, strict=True
        ):
            min_bigrams = max(
                1,
                math.ceil(
                    round(self._min_overlap * np.count_nonzero(bigram_weights), 9)
                ),
            )
            hits = np.flatnonzero(bigram_weights[bigram_ids])
            spans = _find_densest_spans(
                positions[hits], bigram_ids[hits], min_bigrams, self._passage_words
            )
            for bigram_count, first, last in spans:
                yield Passage(
                    self.families[family],
                    bigram_count,
                    range(positions[hits[first]], positions[hits[last]] + 2),
                    range(first_line[hits[first]], last_line[hits[last]] + 1),
                )

    def _features(self, texts: Sequence[str]) -> Features:
        return self._vocabulary.features(pa.array(texts, pa.string()))

    def _fit(
        self, features: Features, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        held_out = np.arange(len(labels)) % 3 == 0
        targets = np.eye(len(self.families))[labels]
        weights, bias = _fit_logistic_regression(
            features.only(~held_out), targets[~held_out], self._vocabulary.size
        )
        logits = features.only(held_out).times(weights) + bias
        scale, margin = _fit_calibration(logits, targets[held_out])
        return (
            weights * scale,
            bias * scale + margin * np.eye(len(self.families))[UNKNOWN],
        )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split ``texts`` on non-alphanumeric ASCII and return all words and the count per text."""
    translation_table = bytearray(b" " * 128 + bytes(range(128, 256)))
    for character in ascii_letters + digits:
        translation_table[ord(character)] = ord(
            "0" if character in digits else character.lower()
        )
    data, offsets = to_bytes(texts)
    normalized = from_bytes(
        data.tobytes().translate(translation_table), offsets, pa.large_string()
    )
    return flatten(pc.ascii_split_whitespace(pc.ascii_trim_whitespace(normalized)))


def _find_densest_spans(
    positions: np.ndarray, bigram_ids: np.ndarray, min_bigrams: int, max_span: int
) -> Iterator[tuple[int, int, int]]:
    """Find disjoint spans with at least ``min_bigrams`` distinct bigrams in ``max_span`` words.

    Yield each span's bigram count, first index and last index. Gaps are penalized so that isolated
    matches nearby do not extend a span.
    """
    ends = np.searchsorted(positions, positions + max_span)
    candidates = []
    for first in np.flatnonzero(
        ends - np.arange(len(positions)) >= min_bigrams
    ).tolist():
        seen, window = set(), slice(first, ends[first])
        lengths = (positions[window] - positions[first] + 1).tolist()
        for offset, bigram_id in enumerate(bigram_ids[window].tolist()):
            if bigram_id not in seen:
                seen.add(bigram_id)
                if len(seen) >= min_bigrams:
                    score = len(seen) - _GAP_COST * (lengths[offset] - len(seen))
                    candidates.append((-score, first, first + offset, len(seen)))

    covered = set()
    for _, first, last, count in sorted(candidates):
        if covered.isdisjoint(range(first, last + 1)):
            covered.update(range(first, last + 1))
            yield count, first, last


def _generate_training_examples(
    templates: Mapping[str, Sequence[str]], background: Sequence[str]
) -> Iterator[tuple[str, int]]:
    rng = random.Random(0)

    def augment(notice: str) -> str:
        words = notice.split()
        for _ in range(round(rng.random() * 2 * _CORRUPTION_RATE * len(words))):
            words.pop(rng.randrange(len(words)))
        prefix, suffix = (
            rng.choice(background) if background and rng.random() < 0.3 else ""
            for _ in range(2)
        )
        return " ".join([prefix, *words, suffix])

    yield from ((text, UNKNOWN) for text in background)
    for label, notices in enumerate([LOOKALIKES, *templates.values()]):
        yield from (
            (augment(rng.choice(notices)), label) for _ in range(_EXAMPLES_PER_FAMILY)
        )


def _fit_logistic_regression(
    features: Features, targets: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    features_t = features.transposed(vocab_size)
    num_classes = targets.shape[1]

    def loss(flat_params: np.ndarray) -> tuple[float, np.ndarray]:
        params = flat_params.reshape(-1, num_classes)
        value, errors = _log_loss(features.times(params[:-1]) + params[-1], targets)
        gradient = np.append(features_t.times(errors), errors.sum(axis=0))
        return (
            value + _RIDGE_PENALTY / 2 * flat_params @ flat_params,
            gradient + _RIDGE_PENALTY * flat_params,
        )

    fitted = minimize(
        loss, np.zeros((vocab_size + 1) * num_classes), tolerance=1e-4
    ).reshape(-1, num_classes)
    return fitted[:-1], fitted[-1]


def _fit_calibration(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit a logit scale factor and a bias for the *unknown* class on held-out examples."""
    initial_params = np.array([1.0, 0.0])
    unknown_one_hot = np.eye(targets.shape[1])[UNKNOWN]

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        value, errors = _log_loss(
            logits * params[0] + unknown_one_hot * params[1], targets
        )
        delta = params - initial_params
        gradient = np.array([np.sum(errors * logits), errors[:, UNKNOWN].sum()])
        return value + delta @ delta / 2, gradient + delta

    return minimize(loss, initial_params)


def _log_loss(logits: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the cross-entropy loss and its gradient with respect to the logits."""
    probabilities = _softmax(logits)
    log_sum_exp = logits.max(axis=1) - np.log(probabilities.max(axis=1))
    return log_sum_exp.sum() - np.sum(logits * targets), probabilities - targets


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
