"""Column expressions for processing text and arrays."""

from collections.abc import Callable
from operator import add
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"

# The most common function words in English, German, French and Spanish.
_FUNCTION_WORDS = (
    "the of and to a in is that it for was on are as with be at by this have from or not",
    "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch",
    "le la les de des du un une et en que qui dans pour pas sur est avec par au il ne",
    "el la los las de del y en que un una por con para es no se su al lo como",
)
STOP_WORDS = frozenset(" ".join(_FUNCTION_WORDS).split())


def document_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> Column:
    """Build a join key that uses a text hash to distinguish null or duplicate document ids."""
    return F.struct(F.col("doc_id"), F.xxhash64(document_text()).alias("text_hash"))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase only ASCII letters, so the result does not depend on the Unicode version."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def shingles(words: Column, length: int) -> Column:
    """Return space-joined n-grams of ``length`` words. Fewer words produce one shorter shingle."""
    first_words = F.slice(words, 1, F.greatest(F.size(words) - length + 1, F.lit(1)))
    return F.transform(
        first_words,
        lambda word, i: F.concat_ws(
            " ", word, *(F.get(words, i + n) for n in range(1, length))
        ),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it per element in any higher-order function that uses it.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(numbers: Column) -> Column:
    """Return the sum of an array as a double."""
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Compute an array's inclusive prefix scan with an associative operation (sum by default).

    The stride doubles on each pass, so the cost is O(n log n).
    """

    def scan_step(acc: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        max_power = F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), max_power), array, scan_step)

    return let(values, scan)
