"""The variable catalog, which defines each measure's label and valid range."""

from pyspark.sql import DataFrame

from motevault.functions.measures import UNBOUNDED_RANGE, Range, is_measure_name
from motevault.schema import MEASURES


def collect_valid_ranges(catalog: DataFrame) -> dict[str, Range]:
    """Return the valid range of every measure. Measures missing from the catalog are unbounded.

    At most one row per measure is collected, so the bounds can be literals in a query plan.
    """
    rows = catalog.filter(is_measure_name("variable_name")).take(len(MEASURES))
    valid_ranges = {row.variable_name: (row.min_valid, row.max_valid) for row in rows}
    return {measure: valid_ranges.get(measure, UNBOUNDED_RANGE) for measure in MEASURES}


def collect_referenced_measures(df: DataFrame, column: str) -> list[str]:
    """Return the measures referenced in ``column``, so that scans can prune the others."""
    referenced = (
        df.filter(is_measure_name(column))
        .selectExpr(f"collect_set({column})")
        .first()[0]
    )
    return [measure for measure in MEASURES if measure in referenced]
