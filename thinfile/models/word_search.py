"""Retrieve the top-k chunks for each query by cosine similarity of TF-IDF vectors, without feature hashing.

Common words match a query to most chunks, so query-chunk pairs are never materialized as rows. Instead, each query
block is cogrouped with each chunk shard into a tile, which computes the dot products and returns the top k per query.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from thinfile.functions.text import words
from thinfile.operators.frames import broadcast_if_small, look_up
from thinfile.operators.similarity import rank_by_words
from thinfile.session import checkpoint

# Approximate number of words in each query block and each chunk shard.
WORDS_PER_TILE = 250_000

_HITS_SCHEMA = "utterance_id bigint, chunk_id string, similarity_score double"


def _count_words(df: DataFrame, key: str) -> DataFrame:
    return (
        df.select(key, F.explode(words(F.col("text"))).alias("word"))
        .groupBy(key, "word")
        .count()
    )


def _group_by_tile(
    vectors: DataFrame,
    key: str,
    hash_col: str,
    replica_col: str,
    num_splits: dict[str, int],
) -> GroupedData:
    """Hash-partition the vectors into `hash_col`, replicate them for every `replica_col` value, and group by tile."""
    return (
        vectors.withColumn(
            hash_col, F.pmod(F.xxhash64(key), F.lit(num_splits[hash_col])).cast("int")
        )
        .withColumn(
            replica_col,
            F.explode(F.sequence(F.lit(0), F.lit(num_splits[replica_col] - 1))),
        )
        .groupBy("block", "shard")
    )


def search_by_text(
    queries: DataFrame, chunks: DataFrame, k: int = 3, tile_words: int = WORDS_PER_TILE
) -> DataFrame:
    """Return the `k` most similar chunks for each query, ranked from 1, breaking ties by ascending `chunk_id`.

    A word's weight is its count times ln((1 + chunk count) / document frequency). Out-of-vocabulary words are ignored,
    and a chunk that shares no word with a query is never a hit. The search is exact for any `tile_words`.
    """
    term_counts = checkpoint(_count_words(chunks, "chunk_id"))
    chunk_count = term_counts.select("chunk_id").distinct().count()
    idf = checkpoint(
        term_counts.groupBy("word").agg(
            F.log((1 + chunk_count) / F.count("*")).alias("rarity")
        )
    )

    def compute_normalized_tfidf(df: DataFrame, key: str) -> DataFrame:
        weight = F.col("count") * F.col("rarity")
        l2_norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy(key)))
        return df.select(key, "word", (weight / l2_norm).alias("weight"))

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        return rank_by_words(block, shard, k)

    index = checkpoint(
        compute_normalized_tfidf(look_up(term_counts, idf, "word"), "chunk_id")
    )
    query_terms = _count_words(queries.repartition("utterance_id"), "utterance_id")
    query_terms = checkpoint(
        compute_normalized_tfidf(
            query_terms.join(broadcast_if_small(idf), "word"), "utterance_id"
        )
    )
    num_splits = {
        side: math.ceil(df.count() / tile_words) or 1
        for side, df in (("block", query_terms), ("shard", index))
    }
    blocks = _group_by_tile(query_terms, "utterance_id", "block", "shard", num_splits)
    rank = F.row_number().over(
        Window.partitionBy("utterance_id").orderBy(
            F.desc("similarity_score"), "chunk_id"
        )
    )
    return (
        blocks.cogroup(_group_by_tile(index, "chunk_id", "shard", "block", num_splits))
        .applyInArrow(search_tile, _HITS_SCHEMA)
        .select("utterance_id", rank.alias("hit_rank"), "chunk_id", "similarity_score")
        .filter(F.col("hit_rank") <= k)
    )
