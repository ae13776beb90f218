"""Exact top-k search by inner product with Fagin's threshold algorithm.

Candidates are hash-partitioned into shards and queries into blocks, and each task searches one (block, shard) pair. It
sorts the shard once per dimension and scans the sorted lists to increasing depth: descending for a positive query
component, ascending for a negative one. Every visited row is scored in full. The values at the current depth give an
upper bound on the score of all unseen rows, and a query terminates once that bound falls below its kth best score. The
per-shard results are then merged.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thinfile.llm.batches import get_list_offsets, is_duplicated, find_run_starts

# Target number of vector components per shard. The same limit applies to query blocks.
SHARD_VALUES = 2**21

_QUERY_BATCH_SIZE = 128
_INT64_INFO = np.iinfo(np.int64)
_HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)


def quantize(vector: Column, scale: int) -> Column:
    """Map each component to floor(scale * x), clamped to the long range. Return null if any is null or not finite."""
    vector = vector.cast("array<double>")
    all_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    return F.when(all_finite, F.transform(vector, lambda value: F.floor(value * scale)))


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, shard_values: int = SHARD_VALUES
) -> DataFrame:
    """Return up to `k` top-scoring candidates per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need `vec_id` and an integer array `vector`; other columns are ignored. Self-matches are excluded, and
    ties are broken by the smaller id. Rows with a null id, vector or component are dropped. Rows are deduplicated by
    id, keeping the lexicographically smallest vector. Shorter vectors are zero-padded. Scores are exact, but clamped
    to the long range.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, candidates = _filter_valid_vectors(queries), _filter_valid_vectors(
        candidates
    )
    num_blocks, num_shards = (
        _num_shards(df, k, shard_values) for df in (queries, candidates)
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k)

    query_groups = _shard_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).groupBy("block", "shard")
    candidate_groups = _shard_and_replicate(
        candidates, "shard", num_shards, "block", num_blocks
    ).groupBy("block", "shard")
    hits = query_groups.cogroup(candidate_groups).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    return df.filter(
        F.col("vec_id").isNotNull()
        & F.forall("vector", lambda value: value.isNotNull())
    )


def _num_shards(df: DataFrame, k: int, shard_values: int) -> int:
    """Return the number of shards needed, budgeting for each row's vector components plus its `k` results."""
    num_rows, dim = df.agg(F.count("*"), F.max(F.size("vector"))).first()
    return max(math.ceil(num_rows * ((dim or 0) + k) / shard_values), 1)


def _shard_and_replicate(
    df: DataFrame, shard_col: str, num_shards: int, replica_col: str, num_replicas: int
) -> DataFrame:
    """Assign each row to a shard by hashing its id, then replicate it once per shard of the other input."""
    df = df.withColumn(shard_col, F.pmod(F.hash("vec_id"), F.lit(num_shards)))
    return df.withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    )


def _to_matrix(table: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and each id's lexicographically smallest vector, regardless of input order."""
    vectors = table["vector"].combine_chunks()
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < np.diff(get_list_offsets(vectors))[:, None]] = (
        vectors.flatten().to_numpy()
    )
    ids = table["vec_id"].to_numpy()
    order = (
        np.lexsort([*matrix.T[::-1], ids])
        if is_duplicated(ids).any()
        else ids.argsort()
    )
    unique_idx = order[find_run_starts(ids[order])]
    return ids[unique_idx], matrix[unique_idx]


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    if not len(block) or not len(shard):
        return _HITS_SCHEMA.empty_table()
    dim = max(
        1,
        *(
            np.diff(get_list_offsets(table["vector"].combine_chunks())).max()
            for table in (block, shard)
        ),
    )
    (query_ids, queries), (ids, vectors) = _to_matrix(block, dim), _to_matrix(
        shard, dim
    )
    # Doubles sum integers exactly up to 2^53 and are much faster here than any integer dtype.
    score_bound = (
        np.abs(queries.astype(float)).max() * np.abs(vectors.astype(float)).max() * dim
    )
    dtype = float if score_bound < 2**53 else object
    index = SortedLists(vectors.astype(dtype))
    hits = []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        query_idx, row_idx, scores, _ = index.search(
            queries[batch].astype(dtype), k + 1
        )  # one may be a self-match
        not_self = query_ids[batch][query_idx] != ids[row_idx]
        hits.append(
            pa.record_batch(
                [query_ids[batch][query_idx], ids[row_idx], scores], schema=_HITS_SCHEMA
            ).filter(not_self)
        )
    return pa.Table.from_batches(hits)


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return (
        scores.clip(_INT64_INFO.min, _INT64_INFO.max)
        if scores.dtype == object
        else scores
    ).astype(np.int64)


class SortedLists:
    """Index over one shard's vectors, with one list of rows per dimension, sorted ascending by that component."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.rows = np.argsort(vectors.T, axis=1).T
        self.values = np.take_along_axis(vectors, self.rows, axis=0)

    def search(
        self, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """Return the query indices, row indices and scores of each query's top `k`, plus the number of rows scored.

        Ties are broken by the lower row index. The queries scan the lists together, so a row visited by one query is
        scored for all queries that are still active.
        """
        num_rows = len(self.vectors)
        query_idx = row_idx = scores = np.empty(0, np.int64)
        kth_scores = np.full(len(queries), _INT64_INFO.min)
        seen = np.zeros(num_rows, bool)
        active = np.arange(len(queries))
        depth = 0
        while len(active) and not seen.all():
            depth_range = slice(depth, depth := min(2 * depth + 1, num_rows))
            non_negative = queries[active] >= 0
            visited = np.zeros(num_rows, bool)
            visited[self.rows[::-1][depth_range, non_negative.any(axis=0)]] = True
            visited[self.rows[depth_range, ~non_negative.all(axis=0)]] = True
            new_rows = np.flatnonzero(visited & ~seen)
            seen |= visited

            new_scores = _clip_to_int64(queries[active] @ self.vectors[new_rows].T)
            query_pos, row_pos = np.nonzero(
                _top_k_candidate_mask(new_scores, kth_scores[active], k)
            )
            query_idx, row_idx = np.append(query_idx, active[query_pos]), np.append(
                row_idx, new_rows[row_pos]
            )
            scores = np.append(scores, new_scores[query_pos, row_pos])
            order = np.lexsort((row_idx, ~scores, query_idx))
            rank = np.arange(len(order)) - np.searchsorted(
                query_idx[order], query_idx[order]
            )
            kth_scores[query_idx[order[rank == k - 1]]] = scores[order[rank == k - 1]]
            query_idx, row_idx, scores = (
                column[order[rank < k]] for column in (query_idx, row_idx, scores)
            )

            frontier = np.where(
                non_negative, self.values[num_rows - depth], self.values[depth - 1]
            )
            # Keep searching on equality: an unseen row that ties the kth score could still win the tie-break.
            active = active[
                _clip_to_int64((queries[active] * frontier).sum(axis=1))
                >= kth_scores[active]
            ]
        return query_idx, row_idx, scores, int(seen.sum())


def _top_k_candidate_mask(
    scores: np.ndarray, kth_scores: np.ndarray, k: int
) -> np.ndarray:
    """Return a mask of the scores at or above their query's current kth score, limited to the top `k` per query."""
    mask = scores >= kth_scores[:, None]
    for query_idx in np.flatnonzero(mask.sum(axis=1) > k):
        columns = np.flatnonzero(mask[query_idx])
        mask[
            query_idx,
            columns[np.argsort(~scores[query_idx, columns], kind="stable")[k:]],
        ] = False
    return mask
