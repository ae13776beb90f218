"""Batch many small int64 entries for a shuffle, packing all entries for one shuffle key (`address`) into one row.

Large payloads are split into byte planes and compressed, which shrinks ids and positions to about a byte each. The
more keys there are, the smaller the payloads get, down to a single entry. Small payloads stay uncompressed and are
sliced from one buffer and concatenated back into one, which avoids a Python call per payload.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from thinfile.llm.batches import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    find_run_starts,
)

_MIN_ENTRIES_TO_COMPRESS = 64


def pack(shuffle_keys: np.ndarray, entries: np.ndarray) -> pa.Table:
    """Return one row of `address` (the key), `entries` (the count) and `parcel` (the payload) per run of equal keys.

    The `entries` array has one column per element of `shuffle_keys` and one row per field.
    """
    run_starts = find_run_starts(shuffle_keys)
    counts = np.diff(run_starts, append=len(shuffle_keys))
    is_small = counts < _MIN_ENTRIES_TO_COMPRESS
    uncompressed = to_binary_array(
        entries[:, np.repeat(is_small, counts)].T.ravel(),
        len(entries) * lengths_to_offsets(counts[is_small]),
    )
    large_runs = zip(run_starts[~is_small], counts[~is_small], strict=True)
    compressed = pa.array(
        [_compress(entries[:, start : start + count]) for start, count in large_runs],
        pa.binary(),
    )
    order = np.argsort(~is_small, kind="stable")
    columns = [
        shuffle_keys[run_starts[order]].astype(np.int64),
        counts[order],
        pa.concat_arrays([uncompressed, compressed]),
    ]
    return pa.table(columns, names=["address", "entries", "parcel"])


def unpack(packed: pa.Table, num_fields: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode all payloads into an array with one column per entry, and return it with each entry's source row index."""
    counts = packed["entries"].to_numpy()
    is_small = counts < _MIN_ENTRIES_TO_COMPRESS
    uncompressed = packed["parcel"].filter(is_small).combine_chunks()
    records = pc.binary_join(to_list_array(uncompressed, [0, len(uncompressed)]), b"")[
        0
    ].as_py()
    compressed = zip(
        packed["parcel"].filter(~is_small).to_pylist(),
        counts[~is_small].tolist(),
        strict=True,
    )
    parts = [
        np.frombuffer(records, np.int64).reshape(-1, num_fields).T,
        *(_decompress(*args, num_fields) for args in compressed),
    ]
    order = np.argsort(~is_small, kind="stable")
    return np.hstack(parts), np.repeat(order, counts[order])


def _compress(entries: np.ndarray) -> bytes:
    planes = (
        np.ascontiguousarray(entries)
        .view(np.uint8)
        .reshape(len(entries), -1, 8)
        .transpose(0, 2, 1)
    )
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _decompress(payload: bytes, num_entries: int, num_fields: int) -> np.ndarray:
    planes = np.frombuffer(
        pa.decompress(payload, 8 * num_fields * num_entries, "zstd"), np.uint8
    ).reshape(num_fields, 8, num_entries)
    entry_bytes = np.empty((num_fields, num_entries, 8), np.uint8)
    for plane in range(8):
        entry_bytes[:, :, plane] = planes[:, plane]
    return entry_bytes.view(np.int64)[:, :, 0]
