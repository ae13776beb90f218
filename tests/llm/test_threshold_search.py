"""Test top-k search with the threshold algorithm against brute-force scoring of all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, assert_scalable_plan
from tests.llm import brute_force
from tests.llm.corpora import with_extra_columns
from thinfile.llm import queries
from thinfile.llm.threshold_search import SortedLists, quantize, top_k
from thinfile.session import create_small_df


def vectors(spark, rows):
    return create_small_df(spark, list(rows), "vec_id long, vector array<long>")


def test_sample_embedding_neighbours_match_brute_force(spark, corpus):
    rows = spark.read.parquet(f"{corpus}/embeddings.parquet").collect()
    corpus_vectors = {
        row["vec_id"]: [math.floor(64 * value) for value in row["embedding"]]
        for row in rows
    }
    query_vectors = {
        vec_id: vector for vec_id, vector in corpus_vectors.items() if vec_id % 20 == 0
    }
    result_df = queries.exact_neighbours(spark, corpus)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(result_df, brute_force.top_k(query_vectors, corpus_vectors, 20))
    assert_scalable_plan(result_df)


@pytest.mark.parametrize("k", [3, 500])
def test_ties_and_mixed_vector_lengths_across_many_shards(spark, k):
    rng = random.Random(0)
    corpus_vectors = {
        vec_id: (
            [rng.randint(-2, 2) for _ in range(rng.randint(0, 4))]
            if vec_id % 3
            else [1, 1]
        )
        for vec_id in range(150)
    }
    vectors_df = vectors(spark, corpus_vectors.items())
    assert_same_rows(
        top_k(vectors_df, vectors_df, k, shard_values=40 * (k + 4)),
        brute_force.top_k(corpus_vectors, corpus_vectors, k),
    )


def test_ignores_invalid_and_duplicate_rows(spark):
    rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [3, 0]),
        (2, [3, 0]),
        (None, [9, 9]),
        (3, None),
        (4, [9, None]),
    ]
    rows = with_extra_columns(vectors(spark, rows), "block", "shard", "score", "rank")
    assert_same_rows(top_k(rows, rows, 5), [(1, 1, 2, 3), (2, 1, 1, 3)])


@pytest.mark.parametrize("step", [1, -1])
def test_duplicate_id_uses_smallest_vector_regardless_of_row_order(spark, step):
    vectors_df = vectors(
        spark, [(1, [5, 0]), (1, [2, 9]), (1, [2, 7]), (2, [1, 1])][::step]
    ).coalesce(1)
    assert_same_rows(top_k(vectors_df, vectors_df, 5), [(1, 1, 2, 9), (2, 1, 1, 9)])


def test_empty_queries_or_corpus_return_no_hits(spark):
    non_empty_df = vectors(spark, [(1, [1])])
    empty_df = vectors(spark, [])
    assert (
        top_k(non_empty_df, empty_df, 1).collect()
        == top_k(empty_df, non_empty_df, 1).collect()
        == []
    )


def test_scores_are_exact_beyond_double_precision_and_saturate_on_long_overflow(spark):
    large_value = 2**30 + 1
    hits_df = top_k(
        vectors(spark, [(0, [large_value, 1])]),
        vectors(spark, [(1, [large_value, 0]), (2, [large_value, 1]), (3, [2**62, 0])]),
        3,
    )
    assert_same_rows(
        hits_df,
        [
            (0, 1, 3, 2**63 - 1),
            (0, 2, 2, large_value * large_value + 1),
            (0, 3, 1, large_value * large_value),
        ],
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_values(spark):
    input_vectors = [[0.5, -0.01, 3e38], [], [math.nan], [1.0, -math.inf], [None], None]
    vectors_df = create_small_df(
        spark, [(vector,) for vector in input_vectors], "vector array<float>"
    )
    quantized = [
        row[0] for row in vectors_df.select(quantize(F.col("vector"), 64)).collect()
    ]
    assert quantized == [[32, -1, 2**63 - 1], [], None, None, None, None]


def test_search_terminates_early_in_low_dimensions():
    rng = np.random.default_rng(0)
    corpus_vectors = rng.normal(0, 20, (20_000, 3)).round()
    query_vectors = rng.integers(-9, 9, (30, 3)) + 0.5
    query_vectors = 2 * query_vectors
    query_indices, hit_indices, _, num_scored = SortedLists(corpus_vectors).search(
        query_vectors, 5
    )
    assert num_scored < len(corpus_vectors) / 2
    for i in range(len(query_vectors)):
        assert (
            hit_indices[query_indices == i].tolist()
            == np.argsort(-(corpus_vectors @ query_vectors[i]), kind="stable")[
                :5
            ].tolist()
        )
