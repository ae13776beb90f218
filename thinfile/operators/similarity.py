"""Matrix operations that each similarity search task runs on its batch of vectors."""

import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of elements in any matrix held by a task or broadcast by a job: 32 MB of doubles.
MAX_MATRIX_ELEMENTS = 4_000_000

ArrowListArray = pa.Array | pa.ChunkedArray


def _to_matrix(list_array: ArrowListArray) -> np.ndarray:
    values = pc.list_flatten(list_array).to_numpy()
    return values.reshape(len(list_array), len(values) // max(len(list_array), 1))


def _normalize_rows(vectors: ArrowListArray) -> np.ndarray:
    matrix = _to_matrix(vectors).astype(np.float64)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_top_k(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and inner products of each query's top `k` candidates, breaking ties by lowest index.

    Floating-point rounding in a matrix product depends on its shape. For reproducibility, duplicate candidates
    share one column of the product, and the returned inner products are recomputed in a fixed summation order.
    """
    unique_candidates, inverse = np.unique(candidates, axis=0, return_inverse=True)
    top_indices = np.empty((len(queries), min(k, len(candidates))), dtype=np.int64)
    batch_size = max(MAX_MATRIX_ELEMENTS // len(candidates), 1)
    for start in range(0, len(queries), batch_size):
        scores = (queries[start : start + batch_size] @ unique_candidates.T).take(
            inverse.ravel(), axis=1
        )
        for rank in range(top_indices.shape[1]):
            best_indices = top_indices[start : start + batch_size, rank] = (
                scores.argmax(axis=1)
            )
            scores[np.arange(len(scores)), best_indices] = -np.inf
    return top_indices, (queries[:, None, :] * candidates[top_indices]).sum(axis=2)


def _build_list_array(sizes: np.ndarray, **fields: pa.Array | np.ndarray) -> pa.Array:
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.append(0, sizes.cumsum()).astype(np.int32), structs
    )


def rank_cells(vectors: ArrowListArray, centroids: np.ndarray, k: int) -> pa.Array:
    """Return each vector's `k` nearest unit-length centroids as (`cell_id`, `similarity`), best first."""
    cell_ids, similarities = _find_top_k(_normalize_rows(vectors), centroids, k)
    sizes = np.full(len(cell_ids), cell_ids.shape[1])
    return _build_list_array(
        sizes,
        cell_id=cell_ids.ravel().astype(np.int32),
        similarity=similarities.ravel(),
    )


def rank_passages(
    vectors: ArrowListArray, probe_cells: ArrowListArray, passages: pa.Table, k: int
) -> pa.Array:
    """Return each vector's `k` nearest passages as (`chunk_id`, `similarity_score`), best first.

    A passage is only scored against the vectors that probe its cell.
    """
    passages = passages.sort_by("chunk_id")
    passage_cells = passages["cell_id"].to_numpy()
    queries = _normalize_rows(vectors)
    candidates = _normalize_rows(passages["embedding"])
    probes = _to_matrix(probe_cells)
    top_indices = np.zeros((len(queries), probes.shape[1] * k), dtype=np.int64)
    top_scores = np.full(top_indices.shape, -np.inf)
    for cell_id in np.intersect1d(probes, passage_cells):
        passage_indices = np.flatnonzero(passage_cells == cell_id)
        query_indices, probe_indices = np.nonzero(probes == cell_id)
        local_indices, scores = _find_top_k(
            queries[query_indices], candidates[passage_indices], k
        )
        output_indices = (
            query_indices[:, None],
            probe_indices[:, None] * k + np.arange(local_indices.shape[1]),
        )
        top_indices[output_indices], top_scores[output_indices] = (
            passage_indices[local_indices],
            scores,
        )
    order = np.lexsort((top_indices, -top_scores))[:, :k]
    top_indices = np.take_along_axis(top_indices, order, 1)
    top_scores = np.take_along_axis(top_scores, order, 1)
    is_hit = np.isfinite(top_scores)
    chunk_ids = passages["chunk_id"].take(top_indices[is_hit]).combine_chunks()
    return _build_list_array(
        is_hit.sum(axis=1), chunk_id=chunk_ids, similarity_score=top_scores[is_hit]
    )


def _factorize_ids(ids: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct ids in Spark's ascending order (nulls first), and each row's index into them."""
    unique_ids = ids.unique()
    unique_ids = pa.concat_arrays(
        [unique_ids.filter(unique_ids.is_null()), unique_ids.drop_null().sort()]
    )
    return unique_ids, pc.index_in(ids, unique_ids).to_numpy().astype(np.int64)


def rank_by_words(query_terms: pa.Table, index: pa.Table, k: int) -> pa.Table:
    """Return each query's top `k` passages that share a word with it, as `utterance_id`, `chunk_id`, `similarity_score`.

    Both tables hold sparse unit vectors as rows of id, `word` and positive `weight`. Ties are broken by lowest id.
    """
    query_terms = query_terms.sort_by("word")
    index = index.sort_by("word")
    (query_ids, query_codes), (chunk_ids, chunk_codes) = _factorize_ids(
        query_terms["utterance_id"]
    ), _factorize_ids(index["chunk_id"])
    query_order = np.argsort(query_codes, kind="stable")
    query_terms = query_terms.take(query_order)
    query_codes = query_codes[query_order]
    query_weights = query_terms["weight"].to_numpy()
    passage_weights = index["weight"].to_numpy()

    # Offset and length of each query term's posting list in the inverted index.
    words = index["word"].combine_chunks()
    posting_offsets = (
        pc.index_in(query_terms["word"], words).fill_null(len(words)).to_numpy()
    )
    posting_lengths = np.bincount(
        pc.index_in(words, words).to_numpy(), minlength=len(words) + 1
    )[posting_offsets]

    num_chunks = len(chunk_ids)
    top_indices = np.zeros((len(query_ids), max(min(k, num_chunks), 0)), dtype=np.int64)
    top_scores = np.empty(top_indices.shape)
    batch_ids = (
        np.bincount(query_codes, posting_lengths) + num_chunks
    ).cumsum() // MAX_MATRIX_ELEMENTS
    for start, end in pairwise(
        [*np.unique(batch_ids, return_index=True)[1], len(batch_ids)]
    ):
        term_rows = np.arange(*query_codes.searchsorted([start, end]))
        counts = posting_lengths[term_rows]
        postings = np.arange(counts.sum()) + np.repeat(
            posting_offsets[term_rows] + counts - counts.cumsum(), counts
        )
        flat_indices = (
            np.repeat((query_codes[term_rows] - start) * num_chunks, counts)
            + chunk_codes[postings]
        )
        sums = np.bincount(
            flat_indices,
            np.repeat(query_weights[term_rows], counts) * passage_weights[postings],
            (end - start) * num_chunks,
        )
        # Round so that equally similar passages tie regardless of floating-point summation order.
        scores = np.where(sums > 0, np.rint(sums * 1e12) / 1e12, -np.inf).reshape(
            end - start, num_chunks
        )
        for rank in range(top_indices.shape[1]):
            top_indices[start:end, rank] = scores.argmax(axis=1)
            selected = (np.arange(end - start), top_indices[start:end, rank])
            top_scores[start:end, rank], scores[selected] = scores[selected], -np.inf
    is_hit = np.isfinite(top_scores)
    columns = [
        query_ids.take(is_hit.nonzero()[0]),
        chunk_ids.take(top_indices[is_hit]),
        top_scores[is_hit],
    ]
    return pa.table(columns, names=["utterance_id", "chunk_id", "similarity_score"])
