"""Find the top-k passages for each query by cosine similarity.

Spark distributes the queries across tasks, and each task multiplies a batch of queries by a passage matrix,
so only the top query-passage pairs are materialized as rows. If a count shows that the corpus is small, it
is broadcast and the queries are not shuffled. A larger corpus is sharded: each query is replicated to the
shards of the cells it probes, and the per-shard top-k hits are merged.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thinfile.operators.similarity import MAX_MATRIX_ELEMENTS, rank_cells, rank_passages
from thinfile.session import checkpoint

_HITS_TYPE = "array<struct<chunk_id: string, similarity_score: double>>"
_CELLS_TYPE = "array<struct<cell_id: int, similarity: double>>"
_TILE_KEY = ("cell_id", "shard", "block")

# A tile's cost is its query count times its passage count, so query blocks are kept smaller than shards.
_BLOCKS_PER_SHARD_SIZE = 8


def nearest_cells(vector: Column | str, centroids: np.ndarray, k: int = 1) -> Column:
    """Return the `k` unit-length `centroids` nearest to a valid vector as (`cell_id`, `similarity`), best first."""

    @F.arrow_udf(_CELLS_TYPE)
    def rank_cells_udf(vectors: pa.Array) -> pa.Array:
        return rank_cells(vectors, centroids, k)

    return rank_cells_udf(vector)


def with_hits(
    queries: DataFrame,
    passages: DataFrame,
    k: int = 3,
    centroids: np.ndarray | None = None,
    num_probes: int = 2,
    matrix_limit: int = MAX_MATRIX_ELEMENTS,
) -> DataFrame:
    """Add `hits`: each query's `k` nearest passages as (`chunk_id`, `similarity_score`), best first.

    Queries need a unique `utterance_id`, passages a unique `chunk_id`, and both a valid `embedding`.
    Ties are broken by lowest `chunk_id`. The search is exact unless `centroids` are given: then each passage
    is assigned to its nearest cell, and a query searches only its `num_probes` nearest cells (IVF search).
    """
    passage_count, dimension = passages.agg(
        F.count("*"), F.zeroifnull(F.max(F.size("embedding")))
    ).first()
    if centroids is None or passage_count == 0:
        cell_id, probe_cells = F.lit(0), F.array(F.lit(0))
    else:
        cell_id = nearest_cells("embedding", centroids)[0]["cell_id"]
        probe_cells = nearest_cells("embedding", centroids, num_probes)["cell_id"]
    indexed_passages = passages.select(
        "chunk_id", "embedding", cell_id.alias("cell_id")
    )
    if passage_count * dimension <= matrix_limit:
        return _search_broadcast(queries, probe_cells, indexed_passages, k)
    return _search_sharded(
        queries,
        probe_cells,
        indexed_passages,
        k,
        shard_size=max(matrix_limit // dimension, 1),
    )


def _search_broadcast(
    queries: DataFrame, probe_cells: Column, passages: DataFrame, k: int
) -> DataFrame:
    broadcast_passages = queries.sparkSession.sparkContext.broadcast(passages.toArrow())

    @F.arrow_udf(_HITS_TYPE)
    def rank_passages_udf(vectors: pa.Array, cells: pa.Array) -> pa.Array:
        return rank_passages(vectors, cells, broadcast_passages.value, k)

    # Mark the UDF nondeterministic to prevent pushdown of later filters on the hits, which would run it twice.
    return queries.withColumn(
        "hits", rank_passages_udf.asNondeterministic()("embedding", probe_cells)
    )


def _search_sharded(
    queries: DataFrame,
    probe_cells: Column,
    passages: DataFrame,
    k: int,
    shard_size: int,
) -> DataFrame:
    """Search in tiles, each pairing one shard of a cell's passages with one block of the queries that probe it.

    Shard and block counts come from per-cell row counts, so skewed cells are split into more tiles.
    """
    passages = checkpoint(passages)
    probes = checkpoint(
        queries.select(
            "utterance_id", "embedding", F.explode(probe_cells).alias("cell_id")
        )
    )

    def count_splits(df: DataFrame, split_col: str, split_size: int) -> DataFrame:
        return df.groupBy("cell_id").agg(
            F.ceil(F.count("*") / split_size).alias(f"{split_col}_count")
        )

    block_counts = count_splits(
        probes, "block", math.ceil(shard_size / _BLOCKS_PER_SHARD_SIZE)
    )
    # Safe to broadcast: there is at most one row per centroid.
    split_counts = F.broadcast(
        checkpoint(
            count_splits(passages, "shard", shard_size).join(block_counts, "cell_id")
        )
    )

    def assign_tiles(
        df: DataFrame, key: str, hash_col: str, replica_col: str
    ) -> DataFrame:
        """Hash each row into one `hash_col` split and replicate it across all `replica_col` splits."""
        return (
            df.join(split_counts, "cell_id")
            .withColumn(hash_col, F.pmod(F.xxhash64(key), F.col(f"{hash_col}_count")))
            .withColumn(
                replica_col,
                F.explode(
                    F.sequence(
                        F.lit(0).cast("bigint"), F.col(f"{replica_col}_count") - 1
                    )
                ),
            )
            .select(*_TILE_KEY, key, "embedding")
        )

    def search_tile(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        hits = rank_passages(query_block["embedding"], query_block["cells"], shard, k)
        return pa.table({"utterance_id": query_block["utterance_id"], "hits": hits})

    tiled_queries = assign_tiles(probes, "utterance_id", "block", "shard").withColumn(
        "cells", F.array("cell_id")
    )
    tiles = tiled_queries.groupBy(*_TILE_KEY).cogroup(
        assign_tiles(passages, "chunk_id", "shard", "block").groupBy(*_TILE_KEY)
    )
    top_hits = _merge_top_k_hits(
        tiles.applyInArrow(search_tile, f"utterance_id bigint, hits {_HITS_TYPE}"), k
    )
    return queries.join(top_hits, "utterance_id", "left").withColumn(
        "hits", F.coalesce("hits", F.array().cast(_HITS_TYPE))
    )


def _merge_top_k_hits(tile_hits: DataFrame, k: int) -> DataFrame:
    """Merge the per-tile hits into the overall top `k` for each query."""
    rank_window = Window.partitionBy("utterance_id").orderBy(
        F.desc("similarity_score"), "chunk_id"
    )
    hit = F.struct("chunk_id", "similarity_score").alias("hit")
    return (
        tile_hits.select("utterance_id", F.inline("hits"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= k)
        .groupBy("utterance_id")
        .agg(F.sort_array(F.collect_list(F.struct("rank", hit)))["hit"].alias("hits"))
    )
