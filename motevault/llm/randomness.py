"""Tests of whether a token was drawn at random from its alphabet, as built-in expressions."""

from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from motevault.llm.text import let, total

_CLASS_RUN = "[0-9]+|[A-Z]+|[a-z]+|[^0-9A-Za-z]+"


class Encoding(NamedTuple):
    """An alphabet, in ``classes`` such as digits and capitals. A token must also match ``sign``."""

    name: str
    classes: tuple[str, ...]
    sign: str = ""

    def fits(self, token: Column) -> Column:
        return (F.translate(token, "".join(self.classes), "") == "") & token.rlike(
            self.sign
        )

    def literal(self) -> Column:
        return F.struct(
            F.lit(self.name).alias("name"), F.lit([*self.classes]).alias("classes")
        )


# From the smallest alphabet to the largest; a token has the first encoding that it fits.
ENCODINGS = (
    Encoding("hex", (digits, "abcdef")),
    Encoding("hex_upper", (digits, "ABCDEF")),
    Encoding("base32", ("234567", ascii_uppercase), sign="[2-7]"),
    Encoding("base36", (digits, ascii_lowercase)),
    Encoding("base36_upper", (digits, ascii_uppercase)),
    Encoding("base62", (digits, ascii_uppercase, ascii_lowercase)),
    Encoding("base64", (digits, ascii_uppercase, ascii_lowercase, "+/")),
    Encoding("base64_url", (digits, ascii_uppercase, ascii_lowercase, "-_")),
    Encoding("base64_mixed", (digits, ascii_uppercase, ascii_lowercase, "+/-_")),
)


def score_randomness(token: Column) -> Column:
    """The token's ``encoding``, and the ``p_value`` of its being random in that encoding.

    Four tests are combined by Fisher's method: chi-squared tests that the symbols and the classes
    of symbols are evenly used, a test on the number of runs of one class, and one on the serial
    correlation of neighbouring symbols. Words, paths and counters get values near zero. The token
    needs at least two characters, all of one of the `ENCODINGS`.
    """
    described = (
        F.when(encoding.fits(token), encoding.literal()) for encoding in ENCODINGS
    )

    def battery(encoding: Column) -> Column:
        classes = encoding["classes"]
        alphabet = F.array_join(classes, "")
        log_p_values = [
            _uniformity_test(token, F.split(alphabet, ""), F.length(alphabet)),
            _uniformity_test(token, classes, F.length(alphabet)),
            _runs_test(token, classes, F.length(alphabet)),
            _serial_correlation_test(token, alphabet),
        ]
        return F.struct(
            encoding["name"].alias("encoding"),
            _combine_p_values(log_p_values).alias("p_value"),
        )

    return let(F.coalesce(*described), battery)


def _uniformity_test(token: Column, groups: Column, symbols: Column) -> Column:
    """Pearson's test that each group of the alphabet occurs in proportion to its size."""

    def weighted_square(group: Column) -> Column:
        without = F.aggregate(
            F.split(group, ""), token, lambda rest, one: F.replace(rest, one)
        )
        observed = F.octet_length(token) - F.octet_length(without)
        return F.pow(observed, 2) / F.length(group)

    length = F.octet_length(token)
    statistic = total(F.transform(groups, weighted_square)) * symbols / length - length
    return _log_chi_squared_tail(statistic, F.size(groups) - 1)


def _runs_test(token: Column, classes: Column, symbols: Column) -> Column:
    two_alike, three_alike = (
        _same_class_probability(classes, symbols, n) for n in (2, 3)
    )
    steps = F.octet_length(token) - 1
    changes = F.regexp_count(token, F.lit(_CLASS_RUN)) - 1
    variance = steps * two_alike * (1 - two_alike) + 2 * (steps - 1) * (
        three_alike - two_alike**2
    )
    return _log_chi_squared_tail(
        (changes - steps * (1 - two_alike)) ** 2 / variance, F.lit(1)
    )


def _same_class_probability(classes: Column, symbols: Column, draws: int) -> Column:
    return total(
        F.transform(classes, lambda members: (F.length(members) / symbols) ** draws)
    )


def _serial_correlation_test(token: Column, alphabet: Column) -> Column:
    symbols = F.length(alphabet)
    centred = F.transform(
        F.split(token, ""),
        lambda symbol: F.position(symbol, alphabet) - (symbols + 1) / 2,
    )

    def lagged_products(values: Column) -> Column:
        later = F.slice(values, 2, F.size(values))
        return total(F.transform(later, lambda value, at: value * values[at]))

    standardised = let(centred, lagged_products) / ((symbols**2 - 1) / 12)
    return _log_chi_squared_tail(
        standardised**2 / (F.octet_length(token) - 1), F.lit(1)
    )


def _log_chi_squared_tail(statistic: Column, freedom: Column) -> Column:
    """By Wilson and Hilferty's cube root, and Page's logistic form of the normal tail."""
    spread = 2 / (9 * freedom)
    normal = (F.cbrt(statistic / freedom) - 1 + spread) / F.sqrt(spread)
    log_odds = let(normal, lambda z: 1.5976 * z + 0.070566 * z**3)
    return let(
        log_odds, lambda x: -F.greatest(x, F.lit(0.0)) - F.log1p(F.exp(-F.abs(x)))
    )


def _combine_p_values(log_p_values: list[Column]) -> Column:
    def tail(surprise: Column) -> Column:
        terms = (surprise**n / F.factorial(F.lit(n)) for n in range(len(log_p_values)))
        return F.exp(-surprise) * sum(terms)

    return let(-sum(log_p_values), tail)
