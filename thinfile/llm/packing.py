"""Pack tokenized documents into training sequences by multiway differencing (Karmarkar and Karp, 1982).

Documents longer than a sequence are first split into pieces. The pieces are hash-partitioned into blocks, which
shuffles the corpus and makes the result independent of the input partitioning. Each block is then packed into windows
of nearly equal length, adding windows until the longest fits the capacity. If that would require too much padding, a
few pieces are split again, giving the differencing algorithm smaller items to balance the windows with.
"""

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thinfile.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    get_list_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_starts,
    slices,
)
from thinfile.llm.bpe import encode_texts, get_index_bytes
from thinfile.llm.vocabulary import Vocabulary

BLOCK_BYTES = 4 * 2**20
MAX_PADDING = 0.005

# Per-document overhead added to the text size, which bounds the number of very short pieces in a block.
_DOCUMENT_BYTES = 256

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = 4096,
    block_bytes: int = BLOCK_BYTES,
    max_padding: float = MAX_PADDING,
) -> DataFrame:
    """Tokenize each document, append `end_id` and pack the tokens into sequences, returning one row per piece.

    The columns are `doc_id`, `start` (the piece's token offset in its document), `length`, `doc_tokens`, `ids`
    (little-endian uint32 token ids), `sequence_id` and `offset`. A sequence's pieces are contiguous from offset 0 and
    total at most `capacity` tokens. Sequence ids are unique but not consecutive.

    Padding in each block is at most the fraction `max_padding` of its sequences, or else less than one sequence. A
    higher value splits fewer documents.

    A null or empty text yields a piece containing only `end_id`. Duplicate rows and rows with a null id are packed like
    any other. Pieces of equal length are placed in a deterministic order. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    if not 0 <= max_padding < 1:
        raise ValueError("The share of padding must be at least 0 and below 1")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    total_bytes = docs.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + _DOCUMENT_BYTES)
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in batches:
            for part in slices(batch["text"], get_index_bytes(vocabulary)):
                yield _split_into_pieces(
                    batch["doc_id"][part],
                    encode_texts(vocabulary, batch["text"][part]),
                    end_id,
                    capacity,
                )
        pa.default_memory_pool().release_unused()

    def pack_block(key: tuple[pa.Scalar, ...], pieces: pa.Table) -> pa.Table:
        return _assign_sequences(
            pieces.drop_columns("block"),
            key[0].as_py(),
            num_blocks,
            capacity,
            max_padding,
        )

    pieces = docs.mapInArrow(tokenize_and_split, _PIECE_SCHEMA)
    piece_hash = F.xxhash64(F.coalesce("doc_id", F.crc32("ids")), "start")
    by_block = pieces.withColumn(
        "block", F.pmod(piece_hash, F.lit(num_blocks))
    ).groupBy("block")
    return by_block.applyInArrow(
        pack_block, f"{_PIECE_SCHEMA}, sequence_id long, offset long"
    )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: pa.ListArray, end_id: int, capacity: int
) -> pa.RecordBatch:
    offsets = get_list_offsets(token_ids)
    tokens = np.insert(
        token_ids.flatten().to_numpy().astype("<u4"), offsets[1:], end_id
    )
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = offsets_to_segment_ids(lengths_to_offsets(piece_counts))
    starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
    lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
    columns = [
        doc_ids.take(doc_indices),
        starts,
        lengths,
        doc_lengths[doc_indices],
        to_binary_array(tokens, lengths_to_offsets(lengths)),
    ]
    return pa.record_batch(
        columns, names=["doc_id", "start", "length", "doc_tokens", "ids"]
    )


def _assign_sequences(
    pieces: pa.Table, block_id: int, num_blocks: int, capacity: int, max_padding: float
) -> pa.Table:
    """Assign one block's pieces to sequences. Sorting first keeps the result deterministic across task retries."""
    pieces = pieces.sort_by(
        [(name, "ascending") for name in ("doc_id", "start", "ids")]
    )
    lengths, windows = split_to_fit(pieces["length"].to_numpy(), capacity, max_padding)
    order = np.argsort(windows, kind="stable")
    pieces = _resplit_pieces(pieces, lengths).take(order)
    windows = windows[order]
    block_offsets = lengths_to_offsets(lengths[order])[:-1]
    offsets = block_offsets - block_offsets[find_run_starts(windows)][windows]
    return pieces.append_column(
        "sequence_id", [windows * num_blocks + block_id]
    ).append_column("offset", [offsets])


def _resplit_pieces(pieces: pa.Table, lengths: np.ndarray) -> pa.Table:
    """Split the pieces into parts of the given `lengths`, preserving token order. A part must not span two pieces."""
    piece_offsets = lengths_to_offsets(pieces["length"].to_numpy())
    part_offsets = lengths_to_offsets(lengths)
    piece_indices = piece_offsets.searchsorted(part_offsets[:-1], "right") - 1
    token_bytes, _ = flatten_bytes(pieces["ids"].combine_chunks())
    return pa.table(
        {
            "doc_id": pieces["doc_id"].take(piece_indices),
            "start": pieces["start"].to_numpy()[piece_indices]
            + part_offsets[:-1]
            - piece_offsets[piece_indices],
            "length": lengths,
            "doc_tokens": pieces["doc_tokens"].take(piece_indices),
            "ids": to_binary_array(token_bytes.view("<u4"), part_offsets),
        }
    )


def split_to_fit(
    lengths: np.ndarray, capacity: int, max_padding: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lengths, split into consecutive parts as needed to stay within `max_padding`, and each one's window.

    Once the window limit is reached, any overflow is split off and all parts are partitioned again.
    """
    ideal_windows = lengths.sum() / capacity
    max_windows = max(
        math.ceil(ideal_windows), math.floor(ideal_windows / (1 - max_padding))
    )
    windows = assign_windows(lengths, capacity, max_windows)
    while (overflow := _compute_overflow(lengths, windows, capacity)).any():
        lengths = _split_overflow(lengths, windows, overflow)
        windows = partition_by_differencing(lengths, max_windows)
    return lengths, windows


def _split_overflow(
    lengths: np.ndarray, windows: np.ndarray, overflow: np.ndarray
) -> np.ndarray:
    """Split each window's overflow into a separate part, taken from the shortest item longer than the overflow.

    Short items are merged last, so they determine how balanced the windows are. Splitting long ones takes many more passes.
    """
    max_lengths = np.zeros_like(overflow)
    tail_lengths = np.zeros_like(lengths)
    np.maximum.at(max_lengths, windows, lengths)
    split_sizes = np.minimum(overflow, max_lengths - 1)
    order = np.lexsort((lengths, lengths <= split_sizes[windows], windows))
    tail_lengths[order[find_run_starts(windows[order])]] = split_sizes
    parts = np.column_stack([lengths - tail_lengths, tail_lengths]).ravel()
    return parts[parts > 0]


def assign_windows(
    lengths: np.ndarray, capacity: int, max_windows: float = math.inf
) -> np.ndarray:
    """Assign each length to a window, numbered consecutively from 0.

    Windows are added until none exceeds `capacity` or `max_windows` is reached.
    """
    num_windows = max(
        math.ceil(lengths.sum() / capacity), int((2 * lengths > capacity).sum())
    )
    while True:
        windows = partition_by_differencing(lengths, min(num_windows, max_windows))
        total_overflow = _compute_overflow(lengths, windows, capacity).sum()
        if not total_overflow or num_windows >= max_windows:
            return windows
        num_windows += math.ceil(total_overflow / capacity)


def _compute_overflow(
    lengths: np.ndarray, windows: np.ndarray, capacity: int
) -> np.ndarray:
    return np.maximum(np.bincount(windows, lengths).astype(np.int64) - capacity, 0)


def partition_by_differencing(lengths: np.ndarray, num_windows: int) -> np.ndarray:
    """Partition positive `lengths` into at most `num_windows` windows of nearly equal sums and return each item's window.

    Each item starts as its own partial partition. The two partitions with the largest spread between their largest and
    smallest windows are merged, pairing the largest window of one with the smallest of the other, until one partition
    remains. A partition stores only its non-empty windows, each as a sum and a representative item.
    """
    parents = np.arange(len(lengths))
    heap = [
        (-length, index, [length], [index])
        for index, length in enumerate(lengths.tolist())
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        neg_spread, partition_id, sums, roots = heapq.heappop(heap)
        _, _, other_sums, other_roots = heapq.heappop(heap)
        if (
            len(sums) + len(other_sums) < num_windows
        ):  # Every non-empty window pairs with an empty one, so the spread is unchanged
            sums += other_sums
            roots += other_roots
        else:
            sums, roots = _merge_partitions(
                (sums, roots), (other_sums, other_roots), num_windows, parents
            )
            neg_spread = int(sums.min() - sums.max())
        heapq.heappush(heap, (neg_spread, partition_id, sums, roots))
    while (parents != parents[parents]).any():
        parents = parents[parents]
    return np.unique(parents, return_inverse=True)[1]


def _merge_partitions(
    first: tuple, second: tuple, num_windows: int, parents: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge two partial partitions into `num_windows` windows, updating the union-find array `parents` in place."""
    if len(first[0]) < len(second[0]):
        first, second = second, first
    sums = np.asarray(first[0])
    roots = np.asarray(first[1])
    if (
        len(second[0]) == 1 and len(sums) == num_windows
    ):  # Fast path: by far the most common case, and it needs no sorting
        smallest = sums.argmin()
        sums[smallest] += second[0][0]
        parents[second[1][0]] = roots[smallest]
        return sums, roots
    descending = np.argsort(second[0], kind="stable")[::-1]
    other_sums = np.asarray(second[0])[descending]
    other_roots = np.asarray(second[1])[descending]
    num_empty = num_windows - len(sums)
    paired = np.argsort(sums, kind="stable")[: len(other_sums) - num_empty]
    sums[paired] += other_sums[num_empty:]
    parents[other_roots[num_empty:]] = roots[paired]
    return np.concatenate([sums, other_sums[:num_empty]]), np.concatenate(
        [roots, other_roots[:num_empty]]
    )
