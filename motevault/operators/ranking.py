"""Per-group ranking and order statistics that handle skewed groups too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motevault.scratch import materialize, materialize_with_count
from motevault.session import WINDOW_GROUP_LIMIT_KEY, get_task_count

SortOrder = Sequence[Column | str]

# Groups with more rows than this are sorted across multiple tasks.
MAX_GROUP_ROWS = 250_000


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with their 1-based rank in ``place``.

    Spark also applies small limits before the shuffle, so a skewed key shuffles only ``n`` rows
    per input partition. Limits above the window group limit threshold fall back to `number_rows`.
    """
    if n > int(df.sparkSession.conf.get(WINDOW_GROUP_LIMIT_KEY)):
        numbered = number_rows(df, keys, order_by).filter(f"row_no <= {n}")
        return numbered.withColumnRenamed("row_no", "place").drop("total_rows")
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {n}")


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Return the first row per key, with all its columns."""
    return top_n_per_key(df, keys, order_by, 1).drop("place")


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add the 1-based ``row_no`` within each group and the group's ``total_rows``.

    Group sizes are computed first. Groups with at most ``max_group_rows`` rows use a window
    function, and larger ones use `number_rows_by_range`.
    """
    keyed = df.withColumn("_group", F.struct(*keys))
    group_sizes = keyed.groupBy("_group").count()
    skewed_groups, skewed_count = materialize_with_count(
        group_sizes.filter(f"count > {max_group_rows}")
    )
    if not skewed_count:
        return _number_rows_by_window(df, keys, order_by)

    regular_rows = keyed.join(skewed_groups, "_group", "left_anti").drop("_group")
    skewed_rows = keyed.join(skewed_groups, "_group", "left_semi").drop("_group")
    return _number_rows_by_window(regular_rows, keys, order_by).unionByName(
        number_rows_by_range(skewed_rows, keys, order_by)
    )


def number_rows_by_range(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Number rows like `number_rows`, using a range-partitioned sort to split large groups.

    Rows are numbered within each partition, then offset by the group's row count in preceding
    partitions. The input partition ID is the last range key, so even large sets of ties are split.
    """
    sorted_df = materialize(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(
            get_task_count(df.sparkSession), *keys, *order_by, "_origin"
        )
        .drop("_origin")
        .sortWithinPartitions(*keys, *order_by)
        .withColumn("_slice", F.struct(*keys, F.spark_partition_id().alias("_number")))
        .withColumn("_serial", F.monotonically_increasing_id())
    )
    group_window = Window.partitionBy(*(f"_slice.{key}" for key in keys))
    preceding_count = F.sum("size").over(
        group_window.orderBy("_slice._number")
    ) - F.col("size")
    offsets = (
        sorted_df.groupBy("_slice")
        .agg(F.count("*").alias("size"), F.min("_serial").alias("first_serial"))
        .select(
            "_slice",
            (preceding_count - F.col("first_serial") + 1).alias("_offset"),
            F.sum("size").over(group_window).alias("total_rows"),
        )
    )
    return sorted_df.join(offsets, "_slice").select(
        *df.columns, F.expr("_serial + _offset AS row_no"), "total_rows"
    )


def compute_order_statistics(
    df: DataFrame, keys: Sequence[str], value_col: str, ranks: Mapping[str, str]
) -> DataFrame:
    """Return one row per key with ``total_rows`` and the exact values at the given ascending ranks.

    ``ranks`` maps each output column to a 1-based rank, as a SQL expression over ``total_rows``.
    """
    numbered = number_rows(df.select(*keys, value_col), keys, [value_col])
    return numbered.groupBy(*keys, "total_rows").agg(
        *(
            F.expr(f"max(if(row_no = {ranks[name]}, {value_col}, NULL)) AS {name}")
            for name in ranks
        )
    )


def _number_rows_by_window(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    ordered_window = Window.partitionBy(*keys).orderBy(*order_by)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "row_no": F.row_number().over(ordered_window).cast("bigint"),
            "total_rows": F.count("*").over(unbounded_window),
        }
    )
