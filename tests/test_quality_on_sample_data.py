"""Check model quality on the sample tables, using metrics computed independently of the library."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import numpy as np
import pandas as pd
import pytest

from tests.comparing import pairwise_auc, run_sql
from thinfile import policy
from thinfile.cli import QUERIES
from thinfile.models.clusters import CLUSTER_FEATURES
from thinfile.queries import lessons_sql, scores_sql


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.1"


@pytest.fixture(scope="module")
def result(spark, folder):
    """Return a cached function that runs a query by name and returns a pandas DataFrame."""
    return cache(lambda name: QUERIES[name](spark, str(folder)).toArrow().to_pandas())


@pytest.fixture(scope="module")
def boosted(result):
    """Return `result` after concurrently precomputing the two queries that train full-size boosted trees."""
    with ThreadPoolExecutor() as pool:
        list(pool.map(result, ["train_and_score", "meta_model_predictions"]))
    return result


def unit(vectors) -> np.ndarray:
    matrix = np.stack(list(vectors)).astype(float)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def held_out_auc(borrowers: pd.DataFrame, scores: pd.Series) -> float:
    return pairwise_auc(
        borrowers["label"][borrowers["held_out"]], scores[borrowers["held_out"]]
    )


def get_training_rows(borrowers: pd.DataFrame) -> pd.DataFrame:
    return borrowers[~borrowers["held_out"] & borrowers["label"].notna()]


def test_component_scores_are_calibrated_and_meet_held_out_auc_threshold(result):
    scores = result("component_scores")
    train_df = get_training_rows(scores)
    for component in policy.COMPONENTS:
        mean_probability = train_df[component.column].mean() / component.max_score
        assert mean_probability == pytest.approx(train_df["label"].mean(), abs=0.02)
        assert held_out_auc(scores, scores[component.column]) > 0.52
    assert (
        held_out_auc(scores, scores[list(policy.COMPONENT_COLUMNS)].sum(axis=1)) >= 0.68
    )


@pytest.mark.slow
def test_credit_score_meets_held_out_auc_threshold(boosted):
    components = boosted("component_scores")
    scores = boosted("train_and_score").merge(
        components, on=["user_id", "held_out", *policy.COMPONENT_COLUMNS]
    )
    assert len(scores) == len(components)
    assert held_out_auc(scores, scores["credit_score"]) >= 0.68


@pytest.mark.slow
@pytest.mark.parametrize("version", ["probability_v1", "probability_v2"])
def test_meta_models_are_calibrated_and_meet_held_out_auc_threshold(boosted, version):
    predictions = boosted("meta_model_predictions")
    train_df = get_training_rows(predictions)
    assert train_df[version].mean() == pytest.approx(train_df["label"].mean(), abs=0.03)
    assert held_out_auc(predictions, predictions[version]) >= 0.62


def test_borrower_clusters_converge(result):
    borrowers = result("borrower_clusters")
    features = borrowers[list(CLUSTER_FEATURES)]
    points = (features - features.mean()) / features.std()
    centroids = points.groupby(borrowers["cluster_id"]).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == borrowers["cluster_id"]).mean() >= 0.9
    assert (
        distances[np.arange(len(points)), borrowers["cluster_id"]].sum()
        <= 0.75 * (points.to_numpy() ** 2).sum()
    )


def test_vector_index_cells_converge(result, folder):
    assignments = result("vector_index_cells").merge(
        pd.read_parquet(folder / "embeddings.parquet"), on="vec_id"
    )
    vectors = unit(assignments["embedding"])
    cosines = (
        vectors
        @ unit(
            vectors[assignments["cell_id"] == cell].mean(axis=0) for cell in range(4)
        ).T
    )
    assert (cosines.argmax(axis=1) == assignments["cell_id"]).mean() >= 0.9
    assert (
        np.abs(
            cosines[np.arange(len(assignments)), assignments["cell_id"]]
            - assignments["similarity"]
        ).mean()
        <= 0.05
    )


def test_probing_half_the_cells_has_high_recall(result, folder):
    exact = run_sql(folder, lessons_sql.RETRIEVE_TOP_CHUNKS).df()
    third_best = exact.groupby("utterance_id")["similarity_score"].min()
    probed = result("retrieve_top_chunks_probed")
    assert (
        probed["similarity_score"] >= probed["utterance_id"].map(third_best) - 1e-6
    ).sum() >= 0.9 * len(exact)


def test_text_search_mostly_returns_same_top_module_as_vector_search(result, folder):
    vector_hits = run_sql(folder, lessons_sql.RETRIEVE_TOP_CHUNKS).df()
    merged = (
        result("retrieve_by_text")
        .query("hit_rank == 1")
        .merge(vector_hits, on=["utterance_id", "hit_rank"])
    )
    assert len(merged) > 3000
    assert (
        merged["chunk_id_x"].str.split("_chunk_").str[0] == merged["module_id"]
    ).mean() >= 0.7


def test_same_topic_passages_have_higher_cosine_similarity(result, folder):
    passages = run_sql(folder, lessons_sql.PUBLISH_LESSON_CHUNKS).df()
    embedded = (
        result("embed_texts")
        .merge(passages, left_on="source_id", right_on="chunk_id")
        .dropna(subset="vector")
    )
    cosines = unit(embedded["vector"]) @ unit(embedded["vector"]).T
    same_topic = embedded["topic"].to_numpy()[:, None] == embedded["topic"].to_numpy()
    assert (
        cosines[same_topic & ~np.eye(len(embedded), dtype=bool)].mean()
        > cosines[~same_topic].mean() + 0.05
    )


def test_language_detection_is_accurate_on_held_out_messages(result, folder):
    labels = run_sql(
        folder, "SELECT DISTINCT utterance_id, language_code FROM utterances"
    ).df()
    held_out_df = (
        result("detect_language")
        .merge(labels, on="utterance_id")
        .query("held_out")
        .dropna()
    )
    assert (held_out_df["detected_code"] == held_out_df["language_code"]).mean() >= 0.9


def test_approximate_auc_of_logged_models_is_close_to_exact(result, folder):
    exact = run_sql(folder, scores_sql.COMPARE_MODEL_VERSIONS).df()
    merged = result("model_auc_approx").merge(
        exact, on=["model_name", "model_version"], how="outer"
    )
    assert (
        merged["repaid_count"] + merged["default_count"] == merged["evaluated_count"]
    ).all()
    assert ((merged["auc_estimate"] - merged["auc"]).abs() <= 0.005).all()
