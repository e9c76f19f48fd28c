"""Column expressions for dual-channel sensor measures."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from motevault.schema import MEASURES

# Inclusive lower and upper bounds for valid values.
Range = tuple[float, float]

PM25_RANGE: Range = (0.0, 1000.0)
HUMIDITY_RANGE: Range = (0.0, 100.0)
TEMPERATURE_RANGE: Range = (-60.0, 160.0)
UNBOUNDED_RANGE: Range = (float("-inf"), float("inf"))


def in_range_sql(measure: str, limits: Range) -> str:
    """Build a SQL range check for a measure, for use in expressions that span many measures."""
    low, high = limits
    return f"({measure} >= double('{low!r}') AND {measure} <= double('{high!r}'))"


def channel_mean(
    quantity: str, limits_a: Range, limits_b: Range | None = None
) -> Column:
    """Average the in-range channels of ``quantity``, or return null if neither is in range."""
    a, b = f"{quantity}_a", f"{quantity}_b"
    a_valid = in_range_sql(a, limits_a)
    b_valid = in_range_sql(b, limits_b or limits_a)
    return F.expr(
        f"CASE WHEN {a_valid} AND {b_valid} THEN ({a} + {b}) / 2 "
        f"WHEN {a_valid} THEN {a} WHEN {b_valid} THEN {b} END"
    )


def count_non_null_measures() -> Column:
    """Count the non-null measures in each reading."""
    return F.expr(" + ".join(f"int({measure} IS NOT NULL)" for measure in MEASURES))


def get_measure_by_name(name_col: str, measures: Sequence[str] = MEASURES) -> Column:
    """Return the value of the measure named in ``name_col``, or null if not in ``measures``."""
    if not measures:
        return F.expr("double(NULL)")
    cases = " ".join(f"WHEN '{measure}' THEN {measure}" for measure in measures)
    return F.expr(f"CASE {name_col} {cases} END")


def round_for_comparison(value: Column | str) -> Column:
    """Round to six decimals so that summation order does not affect threshold comparisons."""
    return F.round(value, 6)


def is_measure_name(column: str) -> Column:
    """Check whether the value of ``column`` exactly matches a measure name."""
    return F.expr(f"{column} IN {MEASURES}")


def has_variance(column: str) -> Column:
    """Return an aggregate that checks whether ``column`` varies beyond floating-point noise."""
    return round_for_comparison(F.min(column)) < round_for_comparison(F.max(column))


def unpivot_measures_sql(measures: Sequence[str] = MEASURES) -> str:
    """Build SQL that unpivots a reading into rows of ``slot`` (the measure index) and ``value``.

    Grouping and joining on an integer index instead of a name halves the processing cost.
    """
    return f"posexplode(array({', '.join(measures)})) AS (slot, value)"


def slot_name_sql() -> str:
    """Build SQL that looks up the measure name at index ``slot``."""
    return f"array{MEASURES}[slot]"


def slot_limits_sql(limits: Mapping[str, Range]) -> tuple[str, str]:
    """Build SQL for the lower and upper bounds of the measure at index ``slot``."""
    lower_bounds, upper_bounds = (
        ", ".join(f"double('{limits[name][index]!r}')" for name in MEASURES)
        for index in (0, 1)
    )
    return f"array({lower_bounds})[slot]", f"array({upper_bounds})[slot]"
