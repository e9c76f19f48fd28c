"""Plan sequence layouts and their repeat counts from a histogram of piece lengths.

Implements non-negative least squares histogram packing (Krell et al., "Efficient Sequence Packing
without Cross-contamination", 2021). Similar lengths are binned into classes to keep the fit small
at any capacity. The fitted patterns are then filled with exact lengths, so binning wastes no
space. The cost depends only on the capacity, not on the number of pieces.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

from motevault.llm.solvers import nonnegative_least_squares


class Layout(NamedTuple):
    """A layout shared by ``sequences`` sequences, each with ``room`` tokens of unused capacity.

    ``slots`` holds (length, count) pairs, each describing consecutive pieces of the same length.
    """

    room: int
    slots: tuple[tuple[int, int], ...]
    sequences: int


def plan_layouts(
    histogram: Mapping[int, int], capacity: int, max_depth: int = 3, classes: int = 128
) -> list[Layout]:
    """Return layouts with exactly one position for each piece in the length ``histogram``.

    A fitted pattern has at most ``max_depth`` pieces, drawn from ``classes`` length classes. Pieces
    remaining after the rounded fit are packed using best-fit decreasing.
    """
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have from 1 to {capacity} tokens.")
    unplaced = _UnplacedPieces(histogram, capacity, min(classes, capacity))
    layouts = [
        layout
        for pattern, repeats in fit_patterns(unplaced.class_counts(), max_depth)
        for layout in unplaced.fill(pattern, repeats)
    ]
    return _pack_best_fit_decreasing(layouts, unplaced.counts, capacity)


def fit_patterns(
    class_counts: np.ndarray, max_depth: int
) -> list[tuple[tuple[int, ...], int]]:
    """Return length-class patterns that fill a sequence, with repeats fitted to ``class_counts``.

    ``class_counts[k - 1]`` is the number of pieces that are k class widths long. A piece in the
    last class fills a whole sequence.
    """
    classes = len(class_counts)
    patterns = list(_integer_partitions(classes, max_depth, classes))
    packing_matrix = np.array(
        [np.bincount(pattern, minlength=classes + 1)[1:] for pattern in patterns]
    ).T
    # Weight residuals by length, because short leftover pieces are easier to fit into gaps.
    weights = np.arange(1, classes + 1) / classes
    repeats = np.rint(
        nonnegative_least_squares(
            packing_matrix * weights[:, None], class_counts * weights
        )
    )
    return [(patterns[i], int(repeats[i])) for i in np.flatnonzero(repeats)]


def _integer_partitions(
    total: int, max_parts: int, max_value: int
) -> Iterator[tuple[int, ...]]:
    """Yield descending partitions of ``total`` into at most ``max_parts`` parts <= ``max_value``."""
    if total == 0:
        yield ()
    elif max_parts * max_value >= total:
        for first in range(min(total, max_value), 0, -1):
            yield from (
                (first, *rest)
                for rest in _integer_partitions(total - first, max_parts - 1, first)
            )


class _UnplacedPieces:
    """Tracks the pieces that have not yet been assigned to a layout."""

    def __init__(
        self, histogram: Mapping[int, int], capacity: int, classes: int
    ) -> None:
        self.counts = +Counter(histogram)
        self._capacity = capacity
        self._lengths = sorted(self.counts)
        self._members: list[list[int]] = [[] for _ in range(classes + 1)]
        for length in self._lengths:
            self._members[round(length * classes / capacity)].append(length)

    def class_counts(self) -> np.ndarray:
        return np.array(
            [
                sum(self.counts[length] for length in lengths)
                for lengths in self._members[1:]
            ]
        )

    def fill(self, pattern: Sequence[int], repeats: int) -> Iterator[Layout]:
        """Consume pieces and yield layouts for up to ``repeats`` sequences of ``pattern``."""
        while repeats and (selected := self._choose(pattern)):
            n_sequences = min(
                repeats, *(self.counts[length] // n for length, n in selected.items())
            )
            for length, n in selected.items():
                self.counts[length] -= n * n_sequences
                if not self.counts[length]:
                    self._lengths.remove(length)
            repeats -= n_sequences
            yield Layout(
                self._capacity - sum(selected.elements()),
                tuple(selected.items()),
                n_sequences,
            )

    def _choose(self, pattern: Sequence[int]) -> Counter[int] | None:
        """Select the most frequent remaining length per class, using best fit for the last piece."""
        selected: Counter[int] = Counter()
        free_space = self._capacity

        def count_available(length: int) -> int:
            return self.counts[length] - selected[length]

        for length_class in pattern[:-1]:
            length = max(self._members[length_class], key=count_available, default=0)
            if not count_available(length) or length > free_space:
                return None
            selected[length] += 1
            free_space -= length
        candidate_lengths = reversed(
            self._lengths[: bisect_right(self._lengths, free_space)]
        )
        if best_fit_length := next(filter(count_available, candidate_lengths), None):
            selected[best_fit_length] += 1
        return selected


def _pack_best_fit_decreasing(
    layouts: Sequence[Layout], remaining_counts: Mapping[int, int], capacity: int
) -> list[Layout]:
    """Pack pieces longest first into the tightest fit, assigning equal-length pieces in bulk."""
    empty_layout = Layout(capacity, (), sum(remaining_counts.values()))
    sorted_layouts = sorted([*layouts, empty_layout])
    for length, count in sorted(remaining_counts.items(), reverse=True):
        while count:
            free_space, slots, n_sequences = sorted_layouts.pop(
                bisect_left(sorted_layouts, (length,))
            )
            per_sequence = min(free_space // length, count)
            n_filled = min(n_sequences, count // per_sequence)
            insort(
                sorted_layouts,
                Layout(
                    free_space - per_sequence * length,
                    (*slots, (length, per_sequence)),
                    n_filled,
                ),
            )
            if n_filled < n_sequences:
                insort(
                    sorted_layouts, Layout(free_space, slots, n_sequences - n_filled)
                )
            count -= per_sequence * n_filled
    return [layout for layout in sorted_layouts if layout.slots]
