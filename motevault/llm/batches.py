"""Apply vectorized Python functions to text in size-limited Arrow batches."""

from collections.abc import Buffer, Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays are tens of times larger than the input text.
BATCH_BYTES = 2 << 20


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches of ``df`` and return its output columns as a DataFrame.

    ``df`` must have a ``text`` column. Each batch contains at least one row and at most
    ``batch_bytes`` of text, excluding its last row.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy()
            starts = np.flatnonzero(
                np.diff(group_offsets(sizes)[:-1] // batch_bytes, prepend=-1)
            )
            for start, end in pairwise([*starts, len(batch)]):
                yield pa.record_batch(list(func(batch[start:end])), schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def group_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive groups of the given sizes, plus the end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def flatten(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements of ``lists`` and the length of each list."""
    return lists.flatten(), pc.list_value_length(lists).to_numpy()


def group_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the group index of each element in consecutive groups of the given sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``strings`` and their offsets (see `group_offsets`)."""
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: Buffer, offsets: np.ndarray, data_type: pa.DataType) -> pa.Array:
    """Build a large string or large binary array from bytes and offsets; inverse of `to_bytes`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)
