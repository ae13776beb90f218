"""Build the part of a corpus's de Bruijn graph that is shared between documents.

Every n-gram of `window` words is an edge from the node for its first `window - 1` words to the node for its last
`window - 1` words, and each document is a walk through this graph. An edge is identified by its source coordinates: the
smallest id of a document that contains it, and its first position there. Node n of a source is the start of its edge n.

There are as many edges as words, so they are shuffled as packed binary messages instead of one row each. Edges are
deduplicated within each slice of documents first, so even a passage repeated in a third of the corpus causes no skew.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thinfile.llm.batches import (
    Batches,
    is_duplicated,
    offsets_to_segment_ids,
    find_run_starts,
    segment_sums,
    slices,
)
from thinfile.llm.parcels import pack, unpack
from thinfile.llm.words import MIX_A, dictionary_encode_words, window_hashes

# Bytes of text per slice before the shuffle, and per bucket of edges after it.
BUCKET_BYTES = 6 * 2**20

# Walks and paths are split at source positions that are multiples of this, which bounds the rows that describe them.
PAGE_EDGES = 256

_PARCELS = "address long, entries long, parcel binary, sender long, local boolean"
_WALK_COLUMNS = ["doc_id", "start", "edges", "source_id", "source_start"]


def find_shared_walks(
    docs: DataFrame, window: int, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Find the spans where a document follows consecutive edges of an earlier document.

    Returns `doc_id`, `start`, `edges`, `source_id` and `source_start`. Edges are considered equal if both their 64-bit
    fingerprint and an independently hashed bucket match. Walks whose words are covered by other walks may be omitted.
    """
    buckets = math.ceil(
        (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / bucket_bytes
    )
    partition_edges = partial(_partition_edges, window, buckets, bucket_bytes)
    # Sort the input so that the slices, and therefore the messages, are deterministic across task retries.
    edges = docs.sortWithinPartitions("doc_id").mapInArrow(partition_edges, _PARCELS)
    replies = edges.groupBy("address").applyInArrow(_resolve_edge_sources, _PARCELS)
    walk_schema = ", ".join(f"{name} long" for name in _WALK_COLUMNS)

    def trace_walks(messages: pa.Table) -> pa.Table:
        return _trace_walks(messages, window)

    return replies.groupBy("address").applyInArrow(trace_walks, walk_schema)


def compact_paths(walks: DataFrame) -> DataFrame:
    """Return the shared non-branching paths: `source_id`, `start`, `edges` and the number of `walks` along each.

    A junction is a node where any walk joins or leaves its source. Between two junctions, the same documents enter and
    leave every node by the same edge, so these edges are compacted into one path.
    """
    endpoints = walks.selectExpr(
        "source_id",
        "stack(2, source_start, 1, source_start + edges, -1) AS (start, joining)",
    )
    junctions = endpoints.groupBy("source_id", "start").agg(
        F.sum("joining").alias("joining")
    )
    source_window = Window.partitionBy("source_id").orderBy("start")
    paths = junctions.select(
        "source_id",
        "start",
        (F.lead("start").over(source_window) - F.col("start")).alias("edges"),
        F.sum("joining").over(source_window).alias("walks"),
    )
    return paths.filter("walks > 0")


def _pack_messages(
    addresses: np.ndarray, entries: np.ndarray, sender: int, local: bool = False
) -> pa.Table:
    messages = pack(addresses, entries)
    messages = messages.append_column("sender", [np.full(len(messages), sender)])
    return messages.append_column("local", [np.full(len(messages), local)])


def _find_duplicates(
    *keys: np.ndarray, by: tuple[np.ndarray, ...] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted indices of entries that duplicate an earlier entry's keys, and the first occurrence of each.

    Entries with equal keys are ordered by the `by` columns, then by position.
    """
    indices = np.flatnonzero(is_duplicated(keys[0]))
    indices = indices[np.lexsort([key[indices] for key in reversed((*keys, *by))])]
    run_starts = find_run_starts(*(key[indices] for key in keys))
    first_indices = np.repeat(
        indices[run_starts], np.diff(run_starts, append=len(indices))
    )
    duplicates = np.flatnonzero(indices != first_indices)
    duplicates = duplicates[indices[duplicates].argsort()]
    return indices[duplicates], first_indices[duplicates]


def _partition_edges(
    window: int, buckets: int, slice_bytes: int, batches: Batches
) -> Batches:
    for batch in batches:
        for row_slice in slices(batch["text"], slice_bytes):
            yield from _extract_slice_edges(
                batch["doc_id"][row_slice].to_numpy(),
                batch["text"][row_slice],
                window,
                buckets,
            ).to_batches()
    pa.default_memory_pool().release_unused()


def _extract_slice_edges(
    doc_ids: np.ndarray, texts: pa.Array, window: int, buckets: int
) -> pa.Table:
    """Pack a slice's distinct edges into messages by bucket.

    Duplicates within the slice go into a `local` message, which passes through the next stage with its payload intact.
    """
    words = dictionary_encode_words(texts)
    sender = int(doc_ids[0])
    (starts, offsets), hashes = words.windows(window), words.hashes()
    doc_indices = offsets_to_segment_ids(offsets)
    fingerprints = window_hashes(hashes, window)[starts]
    edges = np.stack(
        [
            fingerprints.view(np.int64),
            doc_ids[doc_indices],
            starts - words.bounds[doc_indices],
        ]
    )
    bucket_ids = (
        window_hashes(hashes, window, MIX_A)[starts] % np.uint64(buckets)
    ).astype(np.min_scalar_type(buckets))

    duplicate_indices, first_indices = _find_duplicates(edges[0], bucket_ids)
    duplicate_edges = np.vstack(
        [edges[1:, duplicate_indices], edges[1:, first_indices]]
    )
    local_messages = _pack_messages(
        np.full(len(duplicate_indices), sender % buckets),
        duplicate_edges,
        sender,
        local=True,
    )
    bucket_ids[duplicate_indices] = buckets
    order = np.argsort(bucket_ids, kind="stable")[
        : len(bucket_ids) - len(duplicate_indices)
    ]
    return pa.concat_tables(
        [
            local_messages,
            _pack_messages(bucket_ids[order], edges.take(order, axis=1), sender),
        ]
    )


def _resolve_edge_sources(messages: pa.Table) -> pa.Table:
    """Reply to each sender with the source coordinates of its edges in this bucket that originate in another slice."""
    edge_messages = messages.filter(pc.invert(messages["local"]))
    local_messages = messages.filter(messages["local"])
    edges, message_indices = unpack(edge_messages, 3)
    duplicate_indices, first_indices = _find_duplicates(
        edges[0], by=(edges[1], edges[2])
    )
    duplicate_edges = np.vstack(
        [edges[1:, duplicate_indices], edges[1:, first_indices]]
    )
    replies = _pack_messages(
        edge_messages["sender"].to_numpy()[message_indices[duplicate_indices]],
        duplicate_edges,
        sender=messages["address"][0].as_py(),
    )
    return pa.concat_tables(
        [
            replies,
            local_messages.set_column(0, "address", local_messages["sender"]).cast(
                replies.schema
            ),
        ]
    )


def _trace_walks(messages: pa.Table, window: int) -> pa.Table:
    """Map a slice's duplicate edges to their sources and chain those consecutive in both document and source."""
    resolved_edges, _ = unpack(messages.filter(pc.invert(messages["local"])), 4)
    local_edges, _ = unpack(messages.filter(messages["local"]), 4)
    doc_ids = np.sort(
        pc.unique(
            pa.array(
                np.concatenate([resolved_edges[0], local_edges[0], local_edges[2]])
            )
        ).to_numpy()
    )

    def pack_key(coordinates: np.ndarray) -> np.ndarray:
        return doc_ids.searchsorted(coordinates[0]) << 32 | coordinates[1]

    match_indices = (
        pc.index_in(
            pa.array(pack_key(local_edges[2:])), pa.array(pack_key(resolved_edges))
        )
        .fill_null(-1)
        .to_numpy()
    )
    local_edges[2:, match_indices >= 0] = resolved_edges[
        2:, match_indices[match_indices >= 0]
    ]
    edges = np.hstack([resolved_edges, local_edges])
    edges = edges[:, edges[2] < edges[0]]
    doc, position, source, source_position = edges[:, pack_key(edges).argsort()]

    indices = np.arange(len(doc))
    walk_starts = find_run_starts(
        doc,
        position - indices,
        source,
        source_position - indices,
        source_position // PAGE_EDGES,
    )
    # In a contiguous run of duplicate edges, the first, the last and every `window`-th edge suffice to cover all words.
    is_required = position % window == 0
    run_starts = find_run_starts(doc, position - indices)
    is_required[run_starts] = is_required[run_starts - 1] = True
    walks = [
        doc[walk_starts],
        position[walk_starts],
        np.diff(walk_starts, append=len(doc)),
        source[walk_starts],
        source_position[walk_starts],
    ]
    return pa.table(walks, names=_WALK_COLUMNS).filter(
        segment_sums(is_required, np.append(walk_starts, len(doc))) > 0
    )
