"""Logging helpers for jobs."""

from pyspark.sql import DataFrame

_MAX_LOGGED_EXAMPLES = 20


def collect_examples(df: DataFrame, column: str) -> list:
    """Return the first few sorted values of a column, for use as examples in a warning."""
    return [
        value
        for (value,) in df.select(column).orderBy(column).take(_MAX_LOGGED_EXAMPLES)
    ]
