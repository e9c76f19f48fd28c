"""Reject junk by a table of thresholds on length, symbols, stop words and lines.

The table is compiled into built-in expressions: one pass over the texts, no shuffle and no Python.
The defaults follow Rae et al., "Scaling Language Models" (2021), loosened for several languages.
"""

from collections.abc import Callable, Collection, Sequence
from math import inf
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motevault.llm.text import STOP_WORDS, WORD, document_text, let, split_words

_SYMBOL = "[#*$%&|<>]"
_BULLET_START = r"\A\s*[-*•]\s"
_REPEAT_WINDOW = 3
_START_BITS = 32


class Rule(NamedTuple):
    """``count``, divided by ``per`` if that is given, must lie from ``low`` to ``high``.

    Both name counts of `apply_rules`. A ratio whose divisor is zero counts as zero.
    """

    name: str
    count: str
    per: str | None = None
    low: float = -inf
    high: float = inf

    def holds(self) -> Column:
        value = F.try_divide(self.count, self.per) if self.per else F.col(self.count)
        return F.coalesce(value, F.lit(0)).between(self.low, self.high)


# What is too short or mostly repeats itself is of no use in any language.
BASE_RULES = (
    Rule("length", "n_words", low=50),
    Rule("repetition", "n_repeat_words", per="n_words", high=0.5),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", low=2.5, high=12),
    Rule("symbols", "n_symbols", per="n_words", high=0.1),
    Rule("stop_words", "n_stop_words", per="n_words", low=0.04),
    Rule("duplicate_lines", "n_dup_lines", per="n_lines", high=0.5),
    Rule("duplicate_line_text", "dup_line_chars", per="line_chars", high=0.3),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", high=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", high=0.3),
)


def apply_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Each document's ``doc_id``, its counts, its ``failed_rules`` and whether it is ``kept``.

    - ``n_words``, and ``word_chars``, the code points in them;
    - ``n_symbols``: the characters among ``#*$%&|<>``;
    - ``n_stop_words``: those of ``stop_words``, as given or capitalised;
    - ``n_repeat_words``: the words in any window of three that occurs more than once;
    - ``n_lines``, those with a word, and ``line_chars``, the code points in them;
    - ``n_dup_lines`` and ``dup_line_chars``: the same for lines that equal an earlier one;
    - ``n_bullet_lines`` and ``n_ellipsis_lines``: list items and lines that trail off.

    A null or empty text has all counts zero, which fails the default rules. A value on a threshold
    passes, and no text is too long. Every row gives one row, also with a null or repeated id, so
    an empty table gives none. Other columns are ignored.
    """
    return _evaluate_rules(documents, F.col("doc_id"), rules, stop_words)


def filter_by_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """The rows that `apply_rules` keeps, with all their columns unchanged."""
    judged = _evaluate_rules(
        documents, F.struct("*").alias("document"), rules, stop_words
    )
    return judged.filter("kept").select("document.*")


def _evaluate_rules(
    documents: DataFrame,
    carried: Column,
    rules: Sequence[Rule],
    stop_words: Collection[str],
) -> DataFrame:
    # A filter is not pushed below `inline`, where it would count once more for every rule.
    counted = documents.select(
        carried, F.inline(F.array(_compute_text_counts(document_text(), stop_words)))
    )
    failures = F.array(*(F.when(~rule.holds(), rule.name) for rule in rules))
    failed = F.array_compact(failures.cast("array<string>"))
    return counted.withColumns({"failed_rules": failed, "kept": F.size(failed) == 0})


def _compute_text_counts(text: Column, stop_words: Collection[str]) -> Column:
    stop_forms = sorted({*stop_words, *(word.capitalize() for word in stop_words)})

    def count(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": _count_code_points(words),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_stop_words": F.size(F.filter(words, lambda word: word.isin(stop_forms))),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "line_chars": _count_code_points(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "dup_line_chars": _count_code_points(lines)
            - _count_code_points(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(_BULLET_START))
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    worded_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        split_words(text),
        lambda words: let(worded_lines, lambda lines: count(words, lines)),
    )


def _count_code_points(strings: Column) -> Column:
    return F.length(F.array_join(strings, ""))


def _ends_with_ellipsis(line: Column) -> Column:
    return let(
        F.btrim(line, F.lit(" \t\r")),
        lambda end: end.endswith("...") | end.endswith("…"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Sorting brings equal windows together, which keeps a long text's cost at n log n.

    Numbers sort much faster than texts, so only windows with equal hashes are compared as text.
    Those that the text's end cuts short equal no other.
    """

    def places(start: Column) -> list[Column]:
        return [start + n for n in range(_REPEAT_WINDOW)]

    def window(start: Column) -> list[Column]:
        return [F.get(words, place) for place in places(start)]

    def hash_and_start(_: Column, start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*window(start)), _START_BITS).bitwiseOR(start)

    def text_and_start(packed: Column) -> Column:
        start = packed.bitwiseAND(2**_START_BITS - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *window(start)).alias("text"), start.alias("start")
        )

    alike = _find_duplicates_by_key(
        F.transform(words, hash_and_start), lambda n: F.shiftright(n, _START_BITS)
    )
    repeated = _find_duplicates_by_key(
        F.transform(alike, text_and_start), lambda one: one.text
    )
    covered = F.transform(repeated, lambda one: F.array(*places(one.start)))
    return F.size(F.array_distinct(F.flatten(covered)))


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Those of ``values`` that share their ``key``, the part by which they sort first."""

    def twins(ordered: Column) -> Column:
        def has_twin(value: Column, at: Column) -> Column:
            return key(value).isin(
                key(F.get(ordered, at - 1)), key(F.get(ordered, at + 1))
            )

        return F.filter(ordered, has_twin)

    return let(F.sort_array(values), twins)
