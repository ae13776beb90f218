"""Helpers for running NumPy and Arrow code over columns in size-bounded slices of rows."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2 * 2**20

Batches = Iterator[pa.RecordBatch]


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to offsets: the start of each segment, followed by the end of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any column differs from its previous value, including index 0."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def is_duplicated(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the keys that occur more than once."""
    sorted_keys = np.sort(keys)
    duplicates = pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    return pc.is_in(pa.array(keys), duplicates).to_numpy(zero_copy_only=False)


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and their offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each segment of numbers into an Arrow binary value, which Spark transfers much faster than a list."""
    byte_offsets = pa.array(values.itemsize * offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and its value offsets. Nulls are treated as empty."""
    filled = texts.cast(pa.binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(filled) + 1, 4 * filled.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def get_list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the offsets of the lists within `lists.flatten()`. Null lists are treated as empty."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def to_struct_array(**fields) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def slices(column: pa.Array, slice_bytes: int) -> list[slice]:
    """Split a string, binary or list column into row slices that exceed `slice_bytes` by at most one row.

    A struct column is sized by its first field.
    """
    if pa.types.is_struct(column.type):
        return slices(column.field(0), slice_bytes)
    if pa.types.is_list(column.type):
        offsets = 8 * get_list_offsets(column)
    else:
        offsets = lengths_to_offsets(pc.binary_length(column).fill_null(0).to_numpy())
    return [
        slice(*bounds)
        for bounds in pairwise(
            [*find_run_starts(offsets[:-1] // slice_bytes), len(column)]
        )
    ]


def sliced_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls `func` on slices of each batch, so working memory is independent of batch size."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slices(batch, slice_bytes):
                yield func(batch[row_slice])
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so Spark does not inline it into filters on its result and evaluate it twice.
    return F.arrow_udf(apply, return_type).asNondeterministic()
