"""Pack document pieces into fixed-capacity training sequences without splitting them.

The packing plan needs only a histogram of piece lengths. It assigns a slot to the n-th piece of each
length, so pieces are matched to slots by row number and packing is global across the corpus.
"""

from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motevault.llm.packing_plan import Layout, plan_layouts
from motevault.operators.ranking import number_rows_by_range
from motevault.scratch import materialize, release_tables

_SLOT_COLUMNS = (
    "length",
    "first_row",
    "rows",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def pack_pieces(
    pieces: DataFrame, capacity: int, order: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Pieces in a sequence are contiguous from offset 0. Every row gets its own position, including
    duplicates, and empty input gives empty output. Pieces of equal length are assigned by the
    ``order`` columns, nulls first. Existing ``sequence_id`` and ``offset`` columns are replaced,
    and all others are preserved. Raises `ValueError` if a length is null or out of range.
    """
    input_df = pieces.drop("sequence_id", "offset")
    materialized_df = materialize(
        input_df.select(
            F.struct("*").alias("piece"), F.coalesce("length", F.lit(0)).alias("length")
        )
    )
    # Map invalid lengths to zero so the collected histogram has at most capacity + 1 rows.
    valid_length = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    histogram = dict(materialized_df.groupBy(valid_length).count().collect())
    slots_df = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_layouts(histogram, capacity))
    )

    numbered_df = number_rows_by_range(
        materialized_df, ["length"], [f"piece.{name}" for name in order]
    )
    release_tables(materialized_df)
    return (
        numbered_df.join(F.broadcast(slots_df), "length")
        .filter("row_no - first_row BETWEEN 0 AND rows - 1")
        .selectExpr(
            "piece.*",
            "first_sequence + (row_no - first_row) DIV per_sequence AS sequence_id",
            "first_offset + (row_no - first_row) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and list the pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _build_slot_table(layouts: Iterable[Layout]) -> pa.Table:
    """Map each layout slot to a range of row numbers among the pieces of that length."""
    rows = []
    assigned_counts = Counter()
    first_sequence = 0
    for layout in layouts:
        offset = 0
        for length, per_sequence in layout.slots:
            count = per_sequence * layout.sequences
            values = (
                length,
                assigned_counts[length] + 1,
                count,
                per_sequence,
                first_sequence,
                offset,
            )
            rows.append(dict(zip(_SLOT_COLUMNS, values, strict=True)))
            assigned_counts[length] += count
            offset += per_sequence * length
        first_sequence += layout.sequences
    return pa.Table.from_pylist(
        rows, pa.schema([(name, pa.int64()) for name in _SLOT_COLUMNS])
    )
