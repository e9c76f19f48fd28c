"""Draw small samples for model fitting at a cost that does not grow with the task count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 2**53


def sample_by_hash(
    df: DataFrame, row_hash: Column, sample_size: int, row_count: int
) -> DataFrame:
    """Return up to ``sample_size`` distinct rows with the lowest ``row_hash`` modulo the hash range.

    ``row_count`` is the number of rows in ``df``, or a slight overestimate. It lets each task
    prefilter to its share of the sample, whereas a plain limit would take ``sample_size`` rows from
    every task.
    """
    sample_key = F.pmod(row_hash, _HASH_RANGE)
    candidates = df.filter(
        sample_key < _HASH_RANGE * min(2 * sample_size / max(row_count, 1), 1.0)
    )
    return candidates.distinct().orderBy(sample_key).limit(sample_size)
