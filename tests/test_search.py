import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.building import make_input_df
from tests.comparing import assert_same_rows, column
from thinfile.functions.vectors import is_valid_vector
from thinfile.models import cells
from thinfile.operators import search, similarity, tutoring
from thinfile.session import create_small_df

DIMENSION = 8
RNG = np.random.default_rng(2)
QUESTION_VECTORS = RNG.normal(size=(60, DIMENSION)).astype(np.float32)

# A third of the passages share the same vector, to exercise tie-breaking and skew one cell.
PASSAGE_VECTORS = RNG.normal(size=(90, DIMENSION)).astype(np.float32)
PASSAGE_VECTORS[::3] = PASSAGE_VECTORS[0]

# Smaller than the passage matrix, to force sharding.
SMALL_SIZE_LIMIT = 32 * DIMENSION


def unit(vectors):
    return vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)


def make_questions_df(spark, vectors=QUESTION_VECTORS):
    return create_small_df(
        spark,
        list(enumerate(vectors.tolist())),
        "utterance_id bigint, embedding array<float>",
    )


def make_passages_df(spark, vectors=PASSAGE_VECTORS):
    rows = [(f"c{i:02d}", vector) for i, vector in enumerate(vectors.tolist())]
    return create_small_df(spark, rows[::-1], "chunk_id string, embedding array<float>")


def brute_force_top_k(k, is_candidate=lambda question, passage: True):
    hits = []
    for utterance_id, question in enumerate(unit(QUESTION_VECTORS)):
        candidates = [
            (-math.fsum(question * passage), f"c{i:02d}")
            for i, passage in enumerate(unit(PASSAGE_VECTORS))
            if is_candidate(question, passage)
        ]
        hits += [
            (utterance_id, rank, chunk_id, -score)
            for rank, (score, chunk_id) in enumerate(sorted(candidates)[:k], 1)
        ]
    return hits


@pytest.fixture(scope="module")
def centroids(spark):
    return cells.fit_centroids(make_passages_df(spark), "chunk_id")


def test_only_complete_finite_non_zero_vectors_are_valid(spark):
    vectors = [
        [0.0, -1.0],
        [1e-40, 0.0],
        [0.0, -0.0],
        [1.0],
        [],
        None,
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    df = make_input_df(
        spark, "embeddings", vec_id=list(range(len(vectors))), embedding=vectors
    )
    validated_df = df.withColumn("usable", is_valid_vector(F.col("embedding"), 2))
    assert column(validated_df, "usable", order="vec_id") == [True, True] + [False] * 7


@pytest.mark.parametrize(
    "limit",
    [similarity.MAX_MATRIX_ELEMENTS, SMALL_SIZE_LIMIT],
    ids=["broadcast", "shards"],
)
class TestBroadcastAndShardedSearch:
    def test_exact_search_equals_brute_force(self, spark, limit):
        hits_df = search.with_hits(
            make_questions_df(spark, QUESTION_VECTORS * 4),
            make_passages_df(spark),
            3,
            matrix_limit=limit,
        )
        assert_same_rows(tutoring.explode_hits(hits_df), brute_force_top_k(3))

    def test_probing_searches_exactly_the_nearest_cells(self, spark, centroids, limit):
        def is_in_probed_cell(question, passage):
            return (
                np.argmax(centroids @ passage) in np.argsort(-centroids @ question)[:2]
            )

        hits_df = search.with_hits(
            make_questions_df(spark), make_passages_df(spark), 3, centroids, 2, limit
        )
        assert_same_rows(
            tutoring.explode_hits(hits_df), brute_force_top_k(3, is_in_probed_cell)
        )

    def test_probing_all_cells_is_exact(self, spark, centroids, limit):
        hits_df = search.with_hits(
            make_questions_df(spark),
            make_passages_df(spark),
            5,
            centroids,
            len(centroids),
            limit,
        )
        assert_same_rows(tutoring.explode_hits(hits_df), brute_force_top_k(5))


def test_rank_passages_handles_empty_questions_or_passages(spark):
    vectors = pa.array(QUESTION_VECTORS[:2].tolist())
    probed_cells = pa.array([[0], [0]])
    shard = make_passages_df(spark).withColumn("cell_id", F.lit(0)).toArrow()
    assert similarity.rank_passages(
        vectors, probed_cells, shard[:0], 3
    ).to_pylist() == [[], []]
    assert (
        similarity.rank_passages(vectors[:0], probed_cells[:0], shard, 3).to_pylist()
        == []
    )


def test_hits_are_not_padded_when_fewer_than_k_passages_exist(spark):
    for num_passages in (0, 2):
        hits_df = search.with_hits(
            make_questions_df(spark),
            make_passages_df(spark, PASSAGE_VECTORS[:num_passages]),
            k=3,
        )
        assert [len(row["hits"]) for row in hits_df.collect()] == [num_passages] * len(
            QUESTION_VECTORS
        )


def test_each_vector_is_assigned_to_nearest_centroid(spark, centroids):
    cosines = unit(PASSAGE_VECTORS) @ centroids.T
    nearest_cells = cosines.argmax(axis=1).tolist()
    assert np.linalg.norm(centroids, axis=1) == pytest.approx([1] * 4)
    assert_same_rows(
        cells.assign_cells(make_passages_df(spark), "chunk_id", centroids),
        [
            (f"c{i:02d}", cell, float(cosines[i, cell]), nearest_cells.count(cell))
            for i, cell in enumerate(nearest_cells)
        ],
    )


@pytest.mark.parametrize(
    ("vectors", "sizes"),
    [
        ([], []),
        ([[1.0, 0.0]] * 3, [3] * 3),
        ([[1.0, 0.0], [2.0, 0.0], [-1.0, 0.0]], [2, 2, 1]),
    ],
)
def test_cell_count_is_capped_by_distinct_unit_vectors(spark, vectors, sizes):
    passages = make_passages_df(spark, np.array(vectors))
    fitted_centroids = cells.fit_centroids(passages, "chunk_id")
    assert len(fitted_centroids) == len(set(sizes))
    assert (
        column(
            cells.assign_cells(passages, "chunk_id", fitted_centroids),
            "cell_size",
            order="chunk_id",
        )
        == sizes
    )
